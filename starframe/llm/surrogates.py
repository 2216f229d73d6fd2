"""Replacement of personal data by keyed surrogates of the same type and format.

Mentions are found by pattern: mail addresses, phone and card numbers, network
addresses, account and social security numbers, secrets in hexadecimal, and
names after a title. Every distinct entity gets one surrogate for the whole
table, so mentions that belonged together still do: phone numbers match with
or without country code, addresses in any case. No two entities share a
surrogate and no surrogate is an entity of the table. A surrogate keeps the
mention's punctuation, case and script. A name has the gender that its titles
give it in the whole table, and in a text with a titled name the same name is
also replaced where it stands without a title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe.llm.common import checkpointed

MALE = "Mr|Sir|Herr|Herrn|Monsieur|Señor|Господин"
FEMALE = "Mrs|Ms|Madam|Frau|Madame|Mme|Señora|Госпожа"
OTHER = "Dr|Prof"
TITLE = rf"\b(?:{MALE}|{FEMALE}|{OTHER})\.? "
NAME = r"\p{Lu}\p{Ll}{1,24}"

#: One pattern per kind of mention; where several fit, the first counts.
PATTERNS = {
    "mail": r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)++[A-Za-z]{2,}",
    "secret": r"(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,128}(?![0-9A-Za-z])",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "address": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "card": r"(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7})(?!\w)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)",
    "name": rf"(?=\p{{Lu}})(?<=[. \p{{Ll}}] )(?:(?<={TITLE})|(?<={TITLE}{NAME} )){NAME}",
}
MENTION = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Every mention has a digit, an at sign or a title; the search for them is much faster.
HINT = rf"[0-9@]|(?:{MALE}|{FEMALE}|{OTHER})\.? \p{{Lu}}"
#: A whole word, or what lies between two words.
PIECE = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+"
#: Characters that hold any title with the word boundary, point and space around it.
TITLE_ROOM = 16
#: Titles of the other gender, for each of a name's own, up to which the name keeps its gender.
EXCEPTIONS = 0.1
#: Syllables of surrogate names by script, with the endings of the two genders.
SYLLABLES = {
    "latin": ("ba be bi da de di fa ga ka la le li ma me mi na ne ni ra re ri sa se si ta te ti va ve vi zo".split(), "no", "na"),
    "cyrillic": ("ба бе да де ди га ка ла ле ли ма ме ми на не ни ра ре ри са се си та те ти ва ве ви зо ро".split(), "нов", "нова"),
}


def _kind(mention: Column) -> Column:
    kind = F.lit("name")
    for name in reversed([k for k in PATTERNS if k != "name"]):
        kind = F.when(mention.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def _entity(kind: Column, mention: Column) -> Column:
    """What mentions of one entity have in common: its letters and digits in lower case."""
    plain = F.lower(F.regexp_replace(mention, r"[^\p{L}\p{N}]", ""))
    return (
        F.when(kind == "phone", F.when(F.length(plain) > 10, F.right(plain, F.lit(10))).otherwise(plain))
        .when(kind.isin("mail", "address"), F.lower(mention))
        .otherwise(plain)
    )


def _draw(digest: Column, at: Column | int, below: int) -> Column:
    """A number below ``below`` from the hex digits of ``digest`` that belong to place ``at``."""
    place = (at if isinstance(at, Column) else F.lit(at)) % 31
    return F.conv(F.substr(digest, place * 4 + 1, F.lit(4)), 16, 10).cast("int") % below


def _surrogate(key: str, attempt: int) -> Column:
    """The surrogate of ``kind``, ``entity``, ``gender``, ``script`` at the given attempt, as letters and digits."""
    parts = F.concat_ws("|", F.lit(key), "kind", "entity", F.lit(str(attempt)))
    digest = F.concat(F.sha2(parts, 256), F.sha2(F.concat(parts, F.lit("+")), 256))
    letters, hexes = F.lit("abcdefghijklmnopqrstuvwxyz"), F.lit("0123456789abcdef")

    def other(char: Column, at: Column) -> Column:
        return (
            F.when(F.col("kind") == "secret", F.substr(hexes, _draw(digest, at, 16) + 1, F.lit(1)))
            .when(char.rlike(r"\p{N}"), _draw(digest, at, 10).cast("string"))
            .when((F.col("kind") == "account") & (at < 2), char)
            .when(char.rlike(r"\p{L}"), F.substr(letters, _draw(digest, at, 26) + 1, F.lit(1)))
            .otherwise(char)
        )

    def filled(text: Column) -> Column:
        return F.array_join(F.transform(F.split(text, ""), other), "")

    entity = F.col("entity")
    octets = F.concat_ws(".", *[(_draw(digest, n, 253) + 1).cast("string") for n in range(4)])
    # Card numbers keep a valid check digit: the last one makes the weighted sum a multiple of ten.
    body = filled(F.substr(entity, F.lit(1), F.length(entity) - 1))
    doubled = F.transform(
        F.split(F.reverse(body), ""),
        lambda c, n: F.when(n % 2 == 0, (c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5)).otherwise(c.cast("int")).cast("int"),
    )
    total = F.aggregate(doubled, F.lit(0), lambda a, x: a + x)
    card = F.concat(body, ((F.lit(10) - total % 10) % 10).cast("string"))
    name = None
    for script, (syllables, male, female) in SYLLABLES.items():
        pool = F.array(*map(F.lit, syllables))
        stem = F.concat(*[F.get(pool, _draw(digest, n, len(syllables))) for n in range(3 + attempt)])
        ending = F.when(F.col("gender") == "male", male).when(F.col("gender") == "female", female).otherwise("")
        own = F.concat(stem, ending)
        name = own if name is None else F.when(F.col("script") == script, own).otherwise(name)
    # The top-level domain of a mail address stays.
    mail = F.concat(filled(F.regexp_extract(entity, r"^(.*)\.[a-z]+$", 1)), F.regexp_extract(entity, r"(\.[a-z]+)$", 1))
    return (
        F.when(F.col("kind") == "address", octets)
        .when(F.col("kind") == "card", card)
        .when(F.col("kind") == "name", name)
        .when(F.col("kind") == "mail", mail)
        .otherwise(filled(entity))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entities`` (``kind, entity, gender, script``, each entity once) with a ``surrogate`` that no other entity has or is.

    Where several draw the same one, the first keeps it and the rest draw
    again, until none is left.
    """
    waiting, settled, attempt = checkpointed(entities), None, 0
    real = waiting.select("kind", F.col("entity").alias("surrogate"))
    while True:
        drawn = waiting.withColumn("surrogate", _surrogate(key, attempt))
        used = real if settled is None else real.unionByName(settled.select("kind", "surrogate"))
        free = drawn.join(used.distinct(), ["kind", "surrogate"], "left_anti")
        first = free.groupBy("kind", "surrogate").agg(F.min(F.struct("entity", "gender", "script")).alias("e"))
        fresh = checkpointed(first.select("kind", "e.*", "surrogate"))
        settled = fresh if settled is None else settled.unionByName(fresh)
        waiting = checkpointed(waiting.join(fresh, ["kind", "entity", "gender", "script"], "left_anti"))
        if waiting.isEmpty():
            return settled
        attempt += 1


def _name_in_case(word: Column, surrogate: Column) -> Column:
    return F.when(word.rlike(r"^\p{Lu}{2,}$"), F.upper(surrogate)).otherwise(F.initcap(surrogate))


def _title_gender(before: Column) -> Column:
    """The gender of the title at the end of ``before``, null for none or one of either gender."""
    return F.when(before.rlike(rf"\b(?:{MALE})\.? $"), "male").when(before.rlike(rf"\b(?:{FEMALE})\.? $"), "female")


def _settled_gender() -> Column:
    """One gender for all mentions of an entity; empty where its titles disagree or tell none."""
    male, female = (F.count_if(F.col("gender") == g) for g in ("male", "female"))
    return F.when(female < male * EXCEPTIONS, "male").when(male < female * EXCEPTIONS, "female").otherwise("")


def _repeated_names(between: Column, names: Column) -> Column:
    """For each text in ``between``, its pieces with the surrogate ``new`` of those that are one of ``names``."""

    def piece(word: Column) -> Column:
        known = F.when(word.rlike(r"^\p{Lu}"), F.try_element_at(names, F.lower(word)))
        return F.struct(word.alias("word"), _name_in_case(word, known).alias("new"))

    return F.transform(between, lambda b: F.transform(F.regexp_extract_all(b, F.lit(PIECE), F.lit(0)), piece))


def _in_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """``surrogate`` with the punctuation and case of ``mention``; both are aligned at their ends."""
    chars = F.split(mention, "")
    plain = r"[\p{L}\p{N}]"

    def placed(char: Column, at: Column) -> Column:
        after = F.length(F.regexp_replace(F.substr(mention, at + 1, F.length(mention)), r"[^\p{L}\p{N}]", ""))
        new = F.substr(surrogate, F.length(surrogate) - after + 1, F.lit(1))
        return (
            F.when(~char.rlike(plain) | (after > F.length(surrogate)), char)
            .when(char.rlike(r"\p{Lu}"), F.upper(new))
            .otherwise(new)
        )

    # A digit of a secret may become a letter, whose case is that of the whole.
    capital = (kind == "secret") & mention.rlike("[A-F]") & ~mention.rlike("[a-f]")
    return (
        F.when(kind == "name", _name_in_case(mention, surrogate))
        .when(capital, F.upper(surrogate))
        .when(kind.isin("mail", "address"), surrogate)
        .otherwise(F.array_join(F.transform(chars, placed), ""))
    )


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced, and the number of ``_mentions`` replaced.

    The same ``key`` gives the same surrogates for the same table. Null and
    empty texts and texts without a mention stay as they are; equal texts
    stay equal.
    """
    text = F.col(text_col)
    has = F.coalesce(text.rlike(HINT) & text.rlike(MENTION), F.lit(False))
    found = docs.filter(has).withColumn("_digest", F.md5(text))
    # A title fits in the last characters before a mention, or before the mention ahead of it.
    ends = F.transform(F.split("text", MENTION, -1), lambda b: F.right(b, F.lit(TITLE_ROOM)))
    parts = found.groupBy("_digest").agg(F.first(text).alias("text")).select(
        "_digest", ends.alias("ends"), F.regexp_extract_all("text", F.lit(MENTION), F.lit(0)).alias("found")
    ).select(
        "_digest",
        F.posexplode(F.arrays_zip(
            F.col("ends").alias("before"), F.concat(F.array(F.lit("")), "ends").alias("earlier"), F.col("found").alias("mention")
        )).alias("at", "part"),
    )
    mention, kind, before, earlier = (F.col(c) for c in ("mention", "kind", "before", "earlier"))
    mentions = checkpointed(
        parts.select("_digest", "at", "part.*").filter("mention is not null").withColumn("kind", _kind(mention)).select(
            "_digest", "at", "mention", "kind", _entity(kind, mention).alias("entity"),
            # The title before a first name is also that of the surname.
            F.when(kind == "name", F.when(before == " ", _title_gender(earlier)).otherwise(_title_gender(before))).alias("gender"),
            F.when((kind == "name") & mention.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin").alias("script"),
        )
    )
    who = ["kind", "entity", "script"]
    surrogates = assign_surrogates(mentions.groupBy(*who).agg(_settled_gender().alias("gender")), key).drop("gender")
    filled = mentions.join(surrogates, who).withColumn("new", _in_format(mention, kind, F.col("surrogate")))
    by_text = filled.groupBy("_digest").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "new"))), lambda x: x["new"]).alias("_new"),
        F.map_from_entries(F.collect_set(F.when(kind == "name", F.struct("entity", "surrogate")))).alias("_names"),
    )
    between, named = F.split(text, MENTION, -1), F.size("_names") > 0
    placed = found.join(by_text, "_digest").withColumn("_pieces", F.when(named, _repeated_names(between, F.col("_names"))))
    rest = F.when(
        named, F.transform("_pieces", lambda b: F.array_join(F.transform(b, lambda p: F.coalesce(p["new"], p["word"])), ""))
    ).otherwise(between)
    repeats = F.size(F.filter(F.flatten("_pieces"), lambda p: p["new"].isNotNull()))
    rebuilt = F.array_join(F.zip_with(rest, "_new", lambda b, n: F.concat(b, F.coalesce(n, F.lit("")))), "")
    columns = [F.col(c) for c in docs.columns if c != text_col]
    changed = placed.select(
        *columns, rebuilt.alias(text_col), (F.size("_new") + F.when(named, repeats).otherwise(0)).alias("_mentions")
    )
    same = docs.filter(~has).select(*columns, text_col, F.lit(0).alias("_mentions"))
    return same.unionByName(changed).select(*docs.columns, "_mentions")
