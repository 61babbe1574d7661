"""Personal data and secrets replaced by surrogates of the same kind.

An entity's surrogate is drawn from a keyed hash of the entity, so all its mentions in
all documents agree (coreference). Surrogates keep the format: digits stay digits,
letters keep case and alphabet, separators stay; a card number passes its checksum, a
name keeps its title and has a given name of the same gender and script. Entities whose
surrogates collide with each other or with a real entity draw again until every
surrogate stands for one entity.

Only built-in functions are used. Texts without entities are passed on where they are.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.store import store

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Г-жа")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Г-н")
_TITLES = "|".join(FEMALE_TITLES + MALE_TITLES)

_HEXADECIMAL = "[0-9A-Fa-f]{32,}+"

#: A part of a name, without the 's of "Stone's".
_WORD = r"\p{Lu}(?:\p{L}|['’-](?=\p{L})(?!s(?!\p{L}))){1,40}+"

#: Kinds of entities; where several match, the first wins.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+)++",
    "secret": r"(?<=[=:][ \"']{0,3})(?<=(?i:password|passwd|secret|token|api_key)\s{0,2}[=:]\s{0,2}[\"']?)[A-Za-z0-9_+/-]{8,}+"
              rf"|{_HEXADECIMAL}(?![A-Za-z0-9])",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
             r"|\+\d{1,3}(?:[ ./()-]{0,3}\d){7,12}(?!\w)"
             # With a leading 0, but no date.
             r"|(?!\d\d[./-]\d\d[./-]\d{4}(?!\d))\(?0\d(?:[ ./()-]{0,2}\d){7,10}(?!\w)",
    "ip": r"(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "number": r"\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"\d(?:[ -]?\d){12,18}(?!\w)",
    "account": r"[A-Z]{2}\d{2}[A-Z0-9]{8,30}(?!\w)",
    "name": rf"(?:{_TITLES})\.? {_WORD}(?: {_WORD})?",
}
#: What stays of a phone number: the country code, or a leading 0.
_PREFIX = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|\(?0)?"
#: Entities start where no word, number or address goes on.
ANY = r"(?<![\w.%+-])(?:" + "|".join(PATTERNS.values()) + ")"
#: What every entity has; most texts have none of it and are spared the patterns.
_HINT = "[0-9@]|(?i:password|passwd|secret|token|api_key)|" + "|".join(f"{t}[. ]" for t in FEMALE_TITLES + MALE_TITLES)

_LATIN, _CYRILLIC, _GREEK = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя", "αβγδεζηθικλμνξοπρστυφχψω"
ALPHABETS = ("0123456789", _LATIN, _LATIN.upper(), _CYRILLIC, _CYRILLIC.upper(), _GREEK, _GREEK.upper())
#: Given names by script and gender, and syllables that surnames are made of.
GIVEN = {
    ("latin", "f"): "Anna Clara Diana Elena Flora Greta Helen Irene Julia Laura Maria Nora Olivia Paula Rosa Vera".split(),
    ("latin", "m"): "Adam Boris Carl David Emil Felix Georg Henry Ivan Jonas Karl Leon Martin Oscar Paul Victor".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Денис Иван Марк Олег Павел".split(),
}
SYLLABLES = {"latin": "ba den fo gar hel kin lo mar ner os pel ran sel tor ver win".split(),
             "cyrillic": "ба ве го дан зо ки лев мар нор ос пет ран сол тур фе хан".split()}


#: After so many attempts, surrogates get a character longer each time, so free ones never run out.
LONGER_FROM = 4


def _draw(n: int, *of: Column | int | str) -> Column:
    return F.pmod(F.xxhash64(*[F.lit(x) if isinstance(x, (int, str)) else x for x in of]), F.lit(n)).cast("int")


def _pick(options: list[str] | tuple[str, ...], *of) -> Column:
    return F.get(F.array(*map(F.lit, options)), _draw(len(options), *of))


def _same_format(value: Column, seed: Column, start: int = 0) -> Column:
    """Each character from ``start`` on as another of its alphabet; others stay."""
    def other(c: Column, i: Column) -> Column:
        out = c
        for letters in ALPHABETS:
            drawn = F.substring(F.lit(letters), _draw(len(letters), seed, i) + 1, F.lit(1))
            out = F.when(F.lit(letters).contains(c) & (c != ""), drawn).otherwise(out)
        return F.when(i < start, c).otherwise(out)
    return F.array_join(F.transform(F.split(value, ""), other), "")


def _card(value: Column, seed: Column) -> Column:
    """Another number of the same format, with a last digit that passes the checksum."""
    drawn = _same_format(value, seed, 1)
    digits = F.reverse(F.regexp_replace(drawn, "[^0-9]", ""))

    def weigh(c: Column, i: Column) -> Column:
        double = c.cast("int") * 2
        return F.when(i == 0, 0).when(i % 2 == 1, double - F.when(double > 9, 9).otherwise(0)).otherwise(c.cast("int"))

    total = F.aggregate(F.transform(F.split(digits, ""), weigh), F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))
    return F.concat(F.regexp_replace(drawn, "[0-9]$", ""),
                    F.pmod(-total, F.lit(10)).cast("string"))


def _name(value: Column, seed: Column, attempt: int) -> Column:
    """Another name with the same title; each attempt has a syllable more, so free ones never run out."""
    words = F.split(value, " ")
    title, female = F.get(words, 0), F.regexp_replace(F.get(words, 0), r"\.$", "").isin(*FEMALE_TITLES)

    def made(script: str) -> Column:
        given = F.when(female, _pick(GIVEN[script, "f"], seed, 1)).otherwise(_pick(GIVEN[script, "m"], seed, 1))
        surname = F.initcap(F.concat(*[_pick(SYLLABLES[script], seed, k) for k in range(2, 6 + attempt)]))
        return F.when(F.size(words) > 2, F.concat(title, F.lit(" "), given, F.lit(" "), surname)).otherwise(F.concat(title, F.lit(" "), surname))

    out = F.when(value.rlike(r"\p{IsCyrillic}"), made("cyrillic")).otherwise(made("latin"))
    return F.when(F.upper(F.get(words, -1 + F.size(words))) == F.get(words, -1 + F.size(words)), F.upper(out)).otherwise(out)


def _surrogate(kind: Column, value: Column, seed: Column, attempt: int) -> Column:
    domain = F.concat(F.lit("@"), _pick(("mail", "post", "inbox"), seed, 1), _draw(10 ** min(3 + attempt, 9), seed, 2).cast("string"), _pick((".example.com", ".example.org", ".example.net"), seed, 3))
    octet = lambda k: (1 + _draw(min(254 + 200 * attempt, 999), seed, k)).cast("string")
    value = F.concat(value, F.lit("0" * max(0, attempt - LONGER_FROM)))
    return (F.when(kind == "email", F.concat(_same_format(F.substring_index(value, "@", 1), seed), domain))
            .when(kind == "ip", F.concat_ws(".", octet(0) if attempt else F.lit("10"), octet(1), octet(2), octet(3)))
            .when(kind == "card", _card(value, seed))
            .when(kind == "account", _same_format(value, seed, 2))
            .when(kind == "name", _name(value, seed, attempt))
            .otherwise(_same_format(value, seed)))


def _kind(value: Column) -> Column:
    out = F.lit("secret")
    for kind in reversed([k for k in PATTERNS if k != "secret"]):
        out = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), kind).otherwise(out)
    # Upper-case digits can look like an account, whose first letters would stay.
    return F.when(value.rlike(f"^{_HEXADECIMAL}$"), "secret").otherwise(out)


def _entity(kind: Column, value: Column) -> Column:
    """What all spellings of an entity have in common: the digits of a card, and those of a
    phone number without country code or leading 0."""
    digits = F.regexp_replace(F.when(kind == "phone", F.regexp_replace(value, _PREFIX, "")).otherwise(value), "[^0-9]", "")
    return F.when(kind.isin("phone", "card"), digits).otherwise(value)


def _spelled(kind: Column, value: Column, surrogate: Column) -> Column:
    """The digits of a surrogate with the separators and country code of ``value``."""
    prefix = F.when(kind == "phone", F.regexp_extract(value, _PREFIX, 0)).otherwise("")
    rest = F.substring(value, F.length(prefix) + 1, F.length(value))
    n_digits = lambda text: F.length(F.regexp_replace(text, "[^0-9]", ""))

    def digit(c: Column, i: Column) -> Column:
        return F.when(c.rlike("^[0-9]$"), F.substring(surrogate, n_digits(F.substring(rest, F.lit(1), i + 1)), F.lit(1))).otherwise(c)

    spelled = F.concat(prefix, F.array_join(F.transform(F.split(rest, ""), digit), ""), F.substring(surrogate, n_digits(rest) + 1, F.length(surrogate)))
    return F.when(kind.isin("phone", "card"), spelled).otherwise(surrogate)


def draw_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``value, surrogate`` for the distinct entities ``value``; no two entities alike.

    Spellings of a phone or card number have the same digits in their surrogates, too.
    """
    spelled = store(values.distinct().withColumn("kind", _kind(F.col("value"))).withColumn("entity", _entity(F.col("kind"), F.col("value"))), "entities")
    known = spelled.select("kind", F.col("entity").alias("value")).distinct()
    taken, waiting, done, attempt = known.select("kind", F.col("value").alias("surrogate")), known, [], 0
    while True:
        seed = F.sha2(F.concat_ws("\n", F.lit(key), "kind", F.lower("value"), F.lit(str(attempt))), 256)
        drawn = waiting.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), seed, attempt))
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("value")) == 1
        drawn = drawn.withColumn("first", first).join(taken.withColumn("used", F.lit(True)), ["kind", "surrogate"], "left")
        drawn = store(drawn.withColumn("good", F.col("first") & F.col("used").isNull()), "drawn")
        good = drawn.where("good").select("kind", "value", "surrogate")
        done.append(good)
        waiting = drawn.where("not good").select("kind", "value")
        if not waiting.take(1):
            break
        taken, attempt = taken.unionByName(good.select("kind", "surrogate")), attempt + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return (spelled.join(out.withColumnRenamed("value", "entity"), ["kind", "entity"])
            .select("value", _spelled(F.col("kind"), F.col("value"), F.col("surrogate")).alias("surrogate")))


def _bare_names(found: Column, drawn: Column) -> Column:
    """A map from the full names and surnames of titled persons to those of their surrogates."""
    def parts(value: Column, surrogate: Column) -> Column:
        words, others = F.split(value, " "), F.split(surrogate, " ")
        pair = lambda at: F.struct(F.array_join(F.slice(words, at, F.size(words) - at + 1), " ").alias("key"),
                                   F.array_join(F.slice(others, at, F.size(others) - at + 1), " ").alias("value"))
        return F.when(value.rlike(f"^{PATTERNS['name']}$"), F.array(pair(F.lit(2)), pair(F.size(words)))).otherwise(F.array())

    pairs = F.flatten(F.zip_with(found, drawn, parts))
    # Of persons with the same surname, the first one has it.
    names = F.array_distinct(F.transform(pairs, lambda p: p["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.filter(pairs, lambda p: p["key"] == n)[0]["value"]))


def replace_entities(documents: DataFrame, id: str = "doc_id", text: str = "text", key: str | None = None) -> DataFrame:
    """The documents with surrogates in ``text``, and ``n_replaced``, their number.

    A person found by a title is also replaced where the text has the full name or surname alone.
    Null and empty texts stay as they are. Whoever has ``key`` can test guesses of an entity, so
    keep it secret; without one a new key is made, and results of other runs have other
    surrogates. An existing column ``n_replaced`` is replaced. The shared folder holds the
    entities found and the texts that may have some until it is cleared.
    """
    key = key or secrets.token_hex(16)
    documents = documents.drop("n_replaced")
    found = F.regexp_extract_all(F.col(text), F.lit(f"({ANY})"), F.lit(1))
    hinted = F.coalesce(F.col(text).rlike(_HINT), F.lit(False))
    some = store(documents.where(hinted).withColumns({
        "_id": F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("text")), "_found": found}), "hinted")
    mentions = some.select("_id", F.posexplode("_found").alias("_at", "value"))
    drawn = draw_surrogates(mentions.select("value"), key)
    replaced = (mentions.join(drawn, "value").groupBy("_id")
                .agg(F.array_sort(F.collect_set(F.struct("_at", "surrogate"))).alias("_drawn")))
    pieces = F.split(F.col(text), ANY, -1)
    weave = lambda pieces, others: F.array_join(F.zip_with(pieces, others, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = (some.where(F.size("_found") > 0).join(replaced, "_id").withColumn("_pieces", pieces)
               .withColumn("_names", _bare_names(F.col("_found"), F.col("_drawn.surrogate"))))
    # Longer names first, so that a full name isn't taken for its surname.
    names = F.array_sort(F.map_keys("_names"), lambda a, b: F.length(b) - F.length(a))
    changed = changed.withColumn("_any", F.when(F.size("_names") > 0, F.concat(
        F.lit(r"(?<![\p{L}\p{N}_])(?:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}\p{N}_])"))))
    bare = lambda piece: F.regexp_extract_all(piece, F.col("_any"), F.lit(0))
    named = lambda piece: weave(F.split(piece, F.col("_any"), -1), F.transform(bare(piece), lambda n: F.col("_names")[n]))
    n_bare = F.aggregate("_pieces", F.lit(0), lambda n, piece: n + F.size(bare(piece)))
    has = F.col("_any").isNotNull()
    changed = (changed.withColumn("_n", F.size("_found") + F.when(has, n_bare).otherwise(0))
               .withColumn(text, weave(F.when(has, F.transform("_pieces", named)).otherwise(F.col("_pieces")), F.col("_drawn.surrogate"))))
    return (documents.where(~hinted).withColumn("n_replaced", F.lit(0))
            .unionByName(some.where(F.size("_found") == 0).select(*documents.columns, F.lit(0).alias("n_replaced")))
            .unionByName(changed.select(*documents.columns, F.col("_n").alias("n_replaced"))))
