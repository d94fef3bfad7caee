"""Replaces personal data and secrets in texts with surrogates of the same kind.

Each entity gets one keyed surrogate wherever it occurs, so references to it stay together.
Names are found after a title. Each part of a name has its own surrogate, and further mentions
of the parts in the same text are replaced too, with or without a title.
Surrogates keep length, punctuation, case and script; vowels stay vowels, and a name keeps its
last letters, which carry gender in many languages. No two entities share a surrogate, and no
surrogate is an entity that occurs itself; where these rules leave none, other last letters and
then longer surrogates are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import with_plain_names
from candlewick.session import materialize

TITLES = r"Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Don|Doña|г-н|г-жа|Κύριος|Κυρία"
NAME = rf"(?!(?:{TITLES})(?!\p{{L}}))\p{{Lu}}\p{{L}}+"
CODES = "|".join([
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",    # e-mail address
    r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])",                 # telephone number
    r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",                            # network address
    r"(?<![\p{L}\p{N}])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![\p{L}\p{N}])",         # payment card
    r"(?<![\p{L}\p{N}])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{L}\p{N}])",                          # social security number
    r"(?<![\p{L}\p{N}])(?=[a-f]*[0-9])[0-9a-f]{32,}(?![\p{L}\p{N}])",                        # access token
])
TITLED = rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{TITLES})\.? ){NAME}(?: {NAME})?"
ENTITY = f"{CODES}|{TITLED}"
# Repeated groups without an upper limit are possessive: the matcher would take stack space for each turn.
LETTERS = [  # vowels and consonants of each script
    ("aeiouyáàâäãåæéèêëíìîïóòôöõøúùûü", "aeiou"), ("bcdfghjklmnpqrstvwxzñçß", "bcdfghklmnprstvz"),
    ("аеёиоуыэюя", "аеиоу"), ("бвгджзйклмнпрстфхцчшщъь", "бвгдзклмнпрст"),
    ("αεηιουωάέήίόύώ", "αειου"), ("βγδζθκλμνξπρσςτφχψ", "βγδκλμνπρστ"),
]
LONGER = [("[а-яё]", "бвгдзклмнпрстжфх"), ("[α-ω]", "βγδκλμνπρστζθξφχ"), ("", "bcdfghklmnprstvz")]  # 16 letters of each script


def surrogate(value: Column, key: str, attempt: Column) -> Column:
    """The surrogate for a lower-case ``value``; another ``attempt`` gives another one.

    The second attempt changes a name's last letters too, and each later one adds a character,
    so a value never runs out of surrogates.
    """
    token = value.rlike("^[0-9a-f]{32,}$")
    name = ~value.rlike("[0-9@]")
    tail = F.when(value.contains("@"), F.length(F.regexp_extract(value, r"\.[^.]*$", 0))).when(name & (attempt == 0), 2).otherwise(0)
    facts = F.struct(
        F.concat(*[F.sha2(F.concat_ws("|", F.lit(key), value, attempt.cast("string"), F.lit(part)), 256)
                   for part in ("a", "b")]).alias("noise"),
        F.length(F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[^0-9])", 0)).alias("head"),
        (F.length(value) - tail).alias("end"), token.alias("token"))

    def same_length_with(fact: Column) -> Column:
        def number(i: Column) -> Column:
            return F.conv(F.substring(fact["noise"], F.pmod(i, F.lit(42)) * 3 + 1, F.lit(3)), 16, 10).cast("int")

        def pick(choices: str, i: Column) -> Column:
            return F.substring(F.lit(choices), number(i) % len(choices) + 1, F.lit(1))

        def char(c: Column, i: Column) -> Column:
            out = F.when((i < fact["head"]) | (i >= fact["end"]), c).when(fact["token"], pick("0123456789abcdef", i)) \
                .when(c.rlike("[0-9]"), pick("0123456789", i))
            for members, choices in LETTERS:
                out = out.when(F.instr(F.lit(members), c) > 0, pick(choices, i))
            return out.when(c.rlike(r"\p{L}"), pick(LETTERS[1][1], i)).otherwise(c)

        address = F.array_join(F.transform(F.split(value, r"\."), lambda part, i: (number(i) % 254 + 1).cast("string")), ".")
        return F.when(value.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), address) \
            .otherwise(F.array_join(F.transform(F.split(value, ""), char), ""))

    # As the one element of an array, the facts are worked out once for all characters.
    same_length = F.transform(F.array(facts), same_length_with)[0]
    spare = F.sha2(F.concat_ws("|", F.lit(key), value, attempt.cast("string"), F.lit("longer")), 256)
    letters = F.coalesce(*[F.when(value.rlike(script), F.translate(spare, "0123456789abcdef", choices))
                           for script, choices in LONGER])
    more = F.substring(F.when(name | value.contains("@"), letters).when(token, spare)
                       .otherwise(F.translate(spare, "abcdef", "012345")), F.lit(1), F.greatest(attempt - 1, F.lit(0)))
    return F.when(value.contains("@"), F.concat(more, same_length)).otherwise(F.concat(same_length, more))


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``values`` (value, no repeats) with a surrogate each that no other value has or is.

    Values that clash try again, all but the first of them; few do, so few rounds are needed.
    """
    tried = values.withColumn("attempt", F.lit(0))
    while True:
        tried = materialize(tried.select("value", "attempt", surrogate(F.col("value"), key, F.col("attempt"))
                                         .alias("surrogate")), "surrogates")
        first = tried.groupBy("surrogate").agg(F.min("value").alias("first"), F.count("*").alias("n"))
        shared = first.where("n > 1").select("surrogate", "first")
        clash = tried.join(shared, "surrogate").where("value <> first").select("value") \
            .union(tried.join(values.select(F.col("value").alias("surrogate")), "surrogate", "left_semi").select("value")) \
            .distinct().withColumn("clash", F.lit(1))
        if clash.isEmpty():
            return tried.select("value", "surrogate")
        tried = tried.join(clash, "value", "left").select("value", (F.col("attempt") + F.coalesce("clash", F.lit(0))).alias("attempt"))


def entity_pattern(found: Column) -> Column:
    """The pattern of all entities in a text where ``ENTITY`` has ``found`` some.

    It takes the parts of the names found there wherever they stand as words, also in capitals.
    """
    names = F.filter(found, lambda x: ~x.rlike("[0-9@]"))
    parts = F.flatten(F.transform(names, lambda x: F.split(x, " ")))
    forms = F.array_distinct(F.concat(parts, F.transform(parts, F.upper), F.transform(parts, F.initcap)))
    part = F.concat(F.lit("(?:"), F.array_join(forms, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(names) == 0, F.lit(CODES)).otherwise(
        F.concat(F.lit(CODES + r"|(?=\p{Lu})(?<!\p{L})"), part, F.lit("(?: "), part, F.lit(")*+")))


def replace_entities(docs: DataFrame, key: str = "candlewick", text: str = "text") -> DataFrame:
    """``docs`` with every entity in ``text`` replaced and their number in ``n_replaced``.

    Texts without entities, empty and null ones stay as they are, with 0. All other columns are
    kept; one named ``n_replaced`` is replaced. Use a ``key`` of your own and keep it secret:
    with it, surrogates can be told from guessed entities.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "n_replaced"]
    found = docs.select(*columns, F.coalesce(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)), F.array()).alias("_found"))
    hit = found.where(F.size("_found") > 0).withColumn("_pattern", entity_pattern(F.col("_found"))) \
        .withColumn("_found", F.when(F.col("_pattern") == CODES, F.col("_found"))
                    .otherwise(F.regexp_extract_all(text, F.col("_pattern"), F.lit(0)))) \
        .withColumn("_list", F.sha2(F.to_json("_found"), 256))
    lists = materialize(hit.select("_list", "_found").groupBy("_list").agg(F.first("_found").alias("_found")), "entities")
    parts = F.when(F.col("entity").rlike("[0-9@]"), F.array("entity")).otherwise(F.split("entity", " "))
    places = lists.select("_list", F.posexplode("_found").alias("at", "entity")) \
        .select("_list", "at", F.posexplode(parts).alias("part", "found")).withColumn("value", F.lower("found"))
    named = assign_surrogates(places.select("value").distinct(), key)
    # The surrogate takes the capitals of the place where it stands.
    cased = F.array_join(F.zip_with(F.split("surrogate", ""), F.split("found", ""),
                                    lambda s, c: F.when(c.rlike(r"\p{Lu}"), F.upper(s)).otherwise(F.coalesce(s, F.lit("")))), "")
    # A tab, which no entity holds, stands before each entity, and a space before a name's further parts.
    piece = F.concat(F.when(F.col("part") == 0, "\t").otherwise(" "), cased)
    ready = places.join(named, "value").groupBy("_list").agg(F.split(F.substring(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("at", "part", piece.alias("s")))), lambda p: p["s"]), ""), 2, 2**31 - 1), "\t").alias("_new"))
    pieces = F.split(text, F.col("_pattern"), -1)
    joined = F.array_join(F.zip_with(pieces, F.col("_new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    done = hit.join(ready, "_list").select(*[joined.alias(text) if c == text else F.col(f"`{c}`")
                                             for c in docs.columns if c != "n_replaced"], F.size("_found").alias("n_replaced"))
    return found.where(F.size("_found") == 0).select(*columns, F.lit(0).alias("n_replaced")).unionByName(done)


def document_surrogates(spark, root: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return replace_entities(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))


def private_documents(spark, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with surrogates in place of personal data; n_chars follows the text."""
    out = replace_entities(with_plain_names(docs, "text")).drop("n_replaced").toDF(*docs.columns)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
