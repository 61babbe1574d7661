"""Column-level helpers: validation rules, exact decimal arithmetic, CSV fields."""
