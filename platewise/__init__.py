"""platewise: a Spark-native warehouse for food-delivery order data.

Raw feeds (customers, restaurants, menu items, orders, order lines) are
validated and deduplicated into a staging layer, modelled as a star schema
with type 2 customer history, and published as one wide order-line table.
Reports, data-quality checks and analytics run on top of the published table.

Every transform is a plain DataFrame function; jobs in ``platewise.plans``
wire them together and store each layer as Parquet under the cluster's shared
checkpoint folder.
"""

__version__ = "0.2.3"
