"""Personal data replaced by invented values of the same kind and shape.

Emails, phone and card numbers, IP addresses, account numbers, access tokens
and names after a title are found by pattern.  Each distinct entity gets one
replacement derived from a secret key: digits become digits, letters letters of
the same case, card numbers keep their checksum, names keep the gender of their
title, their script and capitals.  Initials and middle names count as given names.
The same entity reads the same everywhere, however it is punctuated, and two
entities never share a replacement: replacements that coincide, or that occur as
real values, are drawn again until none does.

Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.texts import without
from bazaarlens.session import stage

# Titles by the gender that they tell; in texts they also stand in capitals.
_TITLES = {
    "man": "Mr Herr Monsieur Señor Sr Don господин Господин",
    "woman": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Doña госпожа Госпожа",
    "person": "Dr Prof Professor Доктор Профессор доктор профессор",
}
_PEOPLE = tuple(_TITLES)
_NAME = r"\p{Lu}(?:[\p{L}'’-]*\p{L}|\.)?"
_ADDRESS = r"\p{L}\p{N}._%+-"


def _titles(kind: str) -> str:
    return "|".join(sorted({form for title in _TITLES[kind].split() for form in (title, title.upper())}, key=len, reverse=True))


#: Kinds of entities in the order in which they are tried.
PATTERNS = {
    "email": rf"(?<![{_ADDRESS}])[{_ADDRESS}]++@(?:[\p{{L}}\p{{N}}-]++\.)++[\p{{L}}\p{{N}}-]*[\p{{L}}\p{{N}}]",
    "token": r"(?<![\p{L}\p{N}])(?=[0-9A-Fa-f]*[A-Fa-f])(?=[0-9A-Fa-f]*[0-9])[0-9A-Fa-f]{32,}(?![\p{L}\p{N}])",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{N}.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?!\.?\p{N})",
    "phone": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\p{N})",
    "card": r"(?<![\p{L}\p{N}])\d(?:[ -]?\d){12,18}(?!\p{N})",
    "id": r"(?<![\p{L}\p{N}])\d{3}-\d{2}-\d{4}(?!\p{N})",
    **{kind: rf"(?<!\p{{L}})(?:{_titles(kind)})\.? {_NAME}(?: {_NAME})*+(?!\p{{L}})" for kind in _PEOPLE},
}
ENTITY = "|".join(PATTERNS.values())

#: Given names by gender and script, and syllables from which surnames are made.
GIVEN = {
    ("man", "latin"): "Adrian Anton Bruno Carl David Emil Felix Gabriel Hugo Jonas Leo Lucas Martin Oscar Paul Robert Simon Thomas Victor Walter",
    ("woman", "latin"): "Alice Anna Bella Clara Diana Elena Emma Flora Greta Helen Ida Julia Laura Lena Maria Nina Olivia Rosa Sara Vera",
    ("person", "latin"): "Alex Andrea Chris Dana Jamie Jordan Kim Lee Morgan Noel Pat Robin Sam Sasha Taylor",
    ("man", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел Роман Степан Фёдор",
    ("woman", "cyrillic"): "Алла Вера Галина Дарья Елена Зоя Инна Лидия Мария Нина Ольга Раиса Софья Тамара Юлия",
    ("person", "cyrillic"): "Валя Женя Саша Слава Шура",
}
_SYLLABLES = {"latin": "ba bel cor dan del fen gar hol kar lam len mar mor nel ran ros sel tor van wen",
              "cyrillic": "ба бел вор гор дан зор кал лем мар мор нел пол рад сол тар ям"}


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\u0001", F.lit(key), *parts), 256)


def _nth(digest: Column, i: Column, below: int) -> Column:
    """The i-th pseudo-random number of a digest, from 0 to ``below`` - 1."""
    return F.pmod(F.conv(F.substr(digest, F.pmod(i * 5, F.lit(58)) + 1, F.lit(6)), 16, 10).cast("long") + i * 7, F.lit(below))


def _masked(core: Column, digest: Column) -> Column:
    """Digits to digits and letters to letters; a hexadecimal token stays hexadecimal."""
    def swap(c: Column, i: Column) -> Column:
        letters = F.when(F.col("kind") == "token", F.lit("abcdef")).otherwise(F.lit("abcdefghijklmnopqrstuvwxyz"))
        letter = F.substr(letters, F.pmod(_nth(digest, i, 1 << 20), F.length(letters)) + 1, F.lit(1))
        return F.when(c.between("0", "9"), _nth(digest, i, 10).cast("string")).when(c.isin(*"._%+-"), c).otherwise(letter)
    return F.array_join(F.transform(F.split(core, "(?!^)(?!$)"), swap), "")


def _luhn(digits: Column) -> Column:
    """Checksum of a digit string, counted from its end."""
    def add(total: Column, c: Column) -> Column:
        n = c["d"].cast("int") * F.when(c["i"] % 2 == 1, 2).otherwise(1)
        return total + F.when(n > 9, n - 9).otherwise(n)
    marked = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), lambda d, i: F.struct(d.alias("d"), i.alias("i")))
    return F.aggregate(marked, F.lit(0), add) % 10


def _pick(words: str, n: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words.split()]), (F.pmod(n, F.lit(len(words.split()))) + 1).cast("int"))


def _name(key: str, round_: int) -> Column:
    """A surname made of syllables, or a given name of the same gender, which later rounds lengthen by syllables."""
    script = F.when(F.col("core").rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    tries = [F.lit(str(round_))] if round_ else []
    last, first = _digest(key, F.lit("surname"), F.col("core"), *tries), _digest(key, F.lit("given"), F.col("core"), *tries)
    def syllables(digest: Column, kind: str, places: range) -> list[Column]:
        return [_pick(_SYLLABLES[kind], _nth(digest, F.lit(i), 1 << 20)) for i in places]
    given = [F.when((F.col("kind") == g) & (script == s), F.concat(_pick(w, _nth(first, F.lit(0), 1 << 20)), *syllables(first, s, range(1, 1 + min(round_, 3) + round_ // 8))))
             for (g, s), w in GIVEN.items()]
    surname = [F.when((F.col("kind") == "surname") & (script == s), F.initcap(F.concat(*syllables(last, s, range(4 + round_ // 4))))) for s in _SYLLABLES]
    return F.coalesce(*given, *surname)


def _candidate(key: str, round_: int) -> Column:
    """The replacement of an entity's core in the given round of drawing."""
    digest = _digest(key, F.col("kind"), F.col("core"), F.lit(str(round_)))
    masked = _masked(F.col("core"), digest)
    card = F.substr(masked, F.lit(1), F.length(masked) - 1)
    missing = F.pmod(_luhn(F.col("core")) - _luhn(F.concat(card, F.lit("0"))), F.lit(10))
    octets = F.array_join(F.array(*[(_nth(digest, F.lit(i), 254) + 1).cast("string") for i in range(4)]), ".")
    mail = F.concat(_masked(F.regexp_extract("core", "^[^@]*", 0), digest), F.lit("@m"), F.substr(digest, F.lit(1), F.lit(10)), F.lit(".example.com"))
    return (F.when(F.col("kind") == "email", mail).when(F.col("kind") == "ip", octets)
            .when(F.col("kind") == "card", F.concat(card, missing.cast("string")))
            .when(F.col("kind") == "account", F.concat(F.substr("core", F.lit(1), F.lit(2)), F.substr(masked, F.lit(3))))
            .when(F.col("kind").isin(*_PEOPLE, "surname"), _name(key, round_)).otherwise(masked))


def _cores(surfaces: DataFrame) -> DataFrame:
    """Kind of each entity and its text without case and punctuation."""
    kind = F.coalesce(*[F.when(F.col("surface").rlike(f"^(?:{p})$"), k) for k, p in PATTERNS.items()], F.lit("id"))
    named = F.lower(F.regexp_replace("surface", r"^\p{L}+\.? ", ""))
    core = (F.when(F.col("kind").isin(*_PEOPLE), named).when(F.col("kind").isin("email", "ip"), F.lower(F.regexp_replace("surface", r"^[._%+-]+", "")))
            .when(F.col("kind") == "phone", F.regexp_replace(F.regexp_replace("surface", r"^\+\d{1,3}(?=[^\d])", ""), r"\D", ""))
            .otherwise(F.lower(F.regexp_replace("surface", r"[^\p{L}\p{N}]", ""))))
    return surfaces.withColumn("kind", kind).withColumn("core", core)


def draw_replacements(entities: DataFrame, key: str) -> DataFrame:
    """One replacement per (``kind``, ``core``), all different and none a real value of that kind.

    Surnames and given names are drawn apart, so that all mentions of a person and of a family agree.
    """
    person, names = F.col("kind").isin(*_PEOPLE), F.split("core", " ")
    people = entities.where(person).select("kind", "core", F.element_at(names, -1).alias("last"), F.when(F.size(names) > 1, F.regexp_replace("core", " [^ ]+$", "")).alias("first"))
    parts = (people.select(F.lit("surname").alias("kind"), F.col("last").alias("core"))
             .unionByName(people.where("first is not null").select("kind", F.col("first").alias("core"))).distinct())
    drawn = _draw(entities.where(~person).unionByName(parts), key)
    family = drawn.where("kind = 'surname'").select(F.col("core").alias("last"), F.col("new").alias("family"))
    given = drawn.where(person).select("kind", F.col("core").alias("first"), F.col("new").alias("given"))
    named = people.join(family, "last").join(given, ["kind", "first"], "left").select("kind", "core", F.concat_ws(" ", "given", "family").alias("new"))
    return drawn.where(~person & (F.col("kind") != "surname")).unionByName(named)


def _draw(entities: DataFrame, key: str, rounds: int = 40) -> DataFrame:
    """A replacement per (``kind``, ``core``), drawn again until all differ; only given names may occur as real ones of others."""
    spark = entities.sparkSession
    real = entities.where(~F.col("kind").isin(*_PEOPLE)).select("kind", F.lower("core").alias("taken"))
    left, settled = entities, None
    for round_ in range(rounds):
        drawn = left.withColumn("new", _candidate(key, round_))
        won = (drawn.where(F.lower("new") != F.lower("core")).groupBy("kind", F.lower("new").alias("taken")).agg(F.min(F.struct("core", "new")).alias("w"))
               .join(real, ["kind", "taken"], "left_anti"))
        if settled is not None:
            won = won.join(settled.select("kind", F.lower("new").alias("taken")), ["kind", "taken"], "left_anti")
        won = stage(won.select("kind", "w.core", "w.new"), spark, "surrogates")
        settled = won if settled is None else settled.unionByName(won)
        left = left.join(won, ["kind", "core"], "left_anti")
        if left.isEmpty():
            return settled
        left = stage(left, spark, "surrogates-left")
    raise ValueError(f"entities without a free replacement after {rounds} rounds")


def _rendered() -> Column:
    """The replacement in the punctuation and case of the entity it stands for."""
    surface, new = F.col("surface"), F.col("new")
    country = F.when(F.col("kind") == "phone", F.regexp_extract(surface, r"^\+\d{1,3}(?=[^\d])", 0)).otherwise("")
    fill = F.aggregate(F.split(F.substr(surface, F.length(country) + 1), "(?!^)(?!$)"), F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
                       lambda s, c: F.when(c.rlike(r"[\p{L}\p{N}]"), F.struct(
                           F.concat(s["out"], F.when((c == F.upper(c)) & (c != F.lower(c)), F.upper(F.substr(new, s["at"] + 1, F.lit(1))))
                                    .otherwise(F.substr(new, s["at"] + 1, F.lit(1)))).alias("out"), (s["at"] + 1).alias("at")))
                       .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))), lambda s: F.concat(country, s["out"]))
    capitals = surface == F.upper(surface)
    return (F.when(F.col("kind").isin(*_PEOPLE), F.concat(F.regexp_extract(surface, r"^\p{L}+\.? ", 0), F.when(capitals, F.upper(new)).otherwise(new)))
            .when(F.col("kind") == "ip", new)
            .when(F.col("kind") == "email", F.concat(F.regexp_extract(surface, r"^[._%+-]*", 0), F.when(capitals, F.upper(new)).otherwise(new))).otherwise(fill))


def replace_entities(documents: DataFrame, key: str, text: str = "text", id_: str = "doc_id") -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, and ``n_entities``, the number of places.

    ``key`` selects the replacements: equal keys give equal results on equal
    tables.  Null and empty texts stay as they are; repeated rows are treated
    alike; an existing column ``n_entities`` is replaced.
    """
    spark = documents.sparkSession
    base = without(documents, "n_entities", "_row", "_new")
    row = F.struct(F.col(f"`{id_}`").alias("id"), F.xxhash64(text).alias("hash"), F.length(text).alias("size"))
    found = (base.where(F.col(text).rlike(r"[0-9@]|" + f"(?:{'|'.join(map(_titles, _PEOPLE))})\\.? ")).select(row.alias("_row"),
             F.regexp_extract_all(F.col(text), F.lit(ENTITY), F.lit(0)).alias("found")).where("size(found) > 0"))
    found = stage(found, spark, "entities")
    surfaces = stage(_cores(found.select(F.explode("found").alias("surface")).distinct()), spark, "entity-forms")
    new = draw_replacements(surfaces.select("kind", "core").distinct(), key)
    forms = surfaces.join(new, ["kind", "core"]).select("surface", _rendered().alias("new"))
    placed = found.select("_row", F.posexplode("found").alias("at", "surface")).distinct().join(forms, "surface")
    rows = placed.groupBy("_row").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "new"))), lambda x: x["new"]).alias("_new"))
    pieces = F.arrays_zip(F.split(F.col(text), ENTITY, -1).alias("kept"), F.col("_new").alias("new"))
    stitched = F.array_join(F.transform(pieces, lambda p: F.concat(p["kept"], F.coalesce(p["new"], F.lit("")))), "")
    return (base.withColumn("_row", row).join(rows, "_row", "left")
            .withColumn(text, F.when(F.col("_new").isNull(), F.col(text)).otherwise(stitched))
            .withColumn("n_entities", F.coalesce(F.size("_new"), F.lit(0))).drop("_row", "_new"))
