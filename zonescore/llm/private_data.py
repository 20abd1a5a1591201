"""Find personal data in texts, and words that give it away.

Email addresses, IP addresses, card numbers and phone numbers are found by
pattern. The corpus then tells which words disclose them: for each word and each
protected value, the pointwise mutual information of their documents is set
against the information that the value itself carries. A word that reaches the
threshold occurs almost only where that value does, and is removed wherever it
stands, also where the value does not.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonescore.session import broadcast_if_small, checkpointed

# Possessive repeats keep the search linear. A match starts where its first run
# does, or right after the match before.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"
# Words of an address belong to it: it is matched first, from its start, and left out.
ADDRESS = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]++"
WORD = r"\p{L}{3,}+"
DISCLOSURE = 0.9
LEAST_SEEN = 3


def passes_luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    length = F.char_length(digits)
    return (F.when(kind == "ip", value.rlike(IP_PARTS))
            .when(kind == "card", F.when(length.between(14, 19), passes_luhn(digits)).otherwise(False))
            .when(kind == "phone", length.between(10, 15)).otherwise(True))


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` as row and text. A row is known by its id and text, in one struct
    so that rows without an id can be joined too."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("row"), "text")


def matched(rows: DataFrame, pattern: Column, kind: str, order: int) -> DataFrame:
    """The matches of a pattern in order, each with the length of the gap before it."""
    gaps, values = F.split("text", pattern, -1), F.regexp_extract_all("text", pattern, F.lit(0))
    return rows.select("row", gaps.alias("gaps"), values.alias("values")).select(
        "row", F.lit(kind).alias("kind"), F.lit(order).alias("kind_order"),
        F.posexplode(F.transform("values", lambda value, i: F.struct(
            value.alias("value"), F.char_length(F.get("gaps", i)).alias("gap")))).alias("n", "match"))


def placed(matches: DataFrame) -> DataFrame:
    """Start and end of each match, in code points; repeated rows count once."""
    upto = F.sum(F.col("match.gap") + F.char_length("match.value")).over(Window.partitionBy("row", "kind").orderBy("n"))
    return (matches.dropDuplicates(["row", "kind", "n"]).withColumn("end", upto)
            .select("row", "kind", "kind_order", (F.col("end") - F.char_length("match.value")).alias("start"), "end",
                    F.col("match.value").alias("value")))


def protected(rows: DataFrame) -> DataFrame:
    """Every valid match of the patterns: row, kind, kind_order, start, end and value."""
    found = [matched(rows.where(F.col("text").rlike(pattern)), F.lit(pattern), kind, order)
             for order, (kind, pattern) in enumerate(PATTERNS.items())]
    return placed(reduce(DataFrame.union, found)).where(is_valid(F.col("kind"), F.col("value")))


def words_of(text: str) -> Column:
    """The different words of a text, as they are written there."""
    found = F.regexp_extract_all(text, F.lit(f"{ADDRESS}|{WORD}"), F.lit(0))
    return F.array_distinct(F.filter(found, lambda word: ~F.contains(word, F.lit("@"))))


def telling_terms(rows: DataFrame, matches: DataFrame, threshold: float, least_seen: int) -> DataFrame:
    """Words in lower case that disclose a protected value: column term.

    With N documents, a word in t of them, a value in v and both in b, the word
    reaches the threshold if b * (N / v) ** (1 - threshold) >= t. As b is v at
    most, words that are too common for a value are left out before they meet it.
    Equal texts are compared once, with their number; so are values that always
    occur together.
    """
    total = rows.where("text is not null").count()
    texts = rows.groupBy("row.text_key").agg(F.count("*").alias("copies"), F.min("row").alias("row"))
    held = checkpointed(matches.select("row.text_key", "value").distinct().join(texts, "text_key"))
    values = (held.groupBy("value").agg(F.sum("copies").alias("value_seen"),
                                        F.sum(F.xxhash64("text_key").cast("decimal(38,0)")).alias("places"))
              .where(F.col("value_seen").between(least_seen, total - 1))
              .groupBy("value_seen", "places").agg(F.min("value").alias("value"))
              .select("value", "value_seen", F.pow(total / F.col("value_seen"), F.lit(1 - threshold)).alias("spread")))
    held = checkpointed(held.join(values, "value"))
    terms = (rows.select(F.explode(F.array_distinct(F.transform(words_of("text"), F.lower))).alias("term"))
             .groupBy("term").agg(F.count("*").alias("term_seen")).where(F.col("term_seen") >= least_seen))
    reach = F.col("value_seen") * F.col("spread")
    near = broadcast_if_small(held.groupBy("row").agg(F.max(reach).alias("reach")))
    words = (rows.join(near, "row").select("row", "reach", F.explode(words_of("text")).alias("word"))
             .select("row", "reach", F.lower("word").alias("term")).distinct()
             .join(terms, "term").where("term_seen <= reach").drop("reach"))
    return (words.join(held, "row").where(F.col("term_seen") <= reach)
            .groupBy("term", "value", "term_seen", "spread").agg(F.sum("copies").alias("both"))
            .where((F.col("both") >= least_seen) & (F.col("both") * F.col("spread") >= F.col("term_seen")))
            .select("term").distinct())


def disclosing(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place of the given words, as rows like those of ``protected``."""
    written = (rows.select("row", F.explode(words_of("text")).alias("word"))
               .join(broadcast_if_small(terms), F.lower("word") == F.col("term"))
               .groupBy("row").agg(F.array_join(F.collect_set("word"), "|").alias("words")))
    pattern = F.concat(F.lit(ADDRESS + r"|(?<!\p{L})(?:"), "words", F.lit(r")(?!\p{L})"))
    return placed(matched(rows.join(written, "row"), pattern, "term", len(PATTERNS))).where(~F.contains("value", F.lit("@")))


def private_spans(docs: DataFrame, threshold: float = DISCLOSURE, least_seen: int = LEAST_SEEN) -> DataFrame:
    """Personal data in every document.

    Takes doc_id and text of ``docs``; other columns are ignored. Returns doc_id,
    text and spans, an array of (start, kind_order, kind, end) in order, for
    each row of ``docs``. Kinds are email, ip, card, phone and term; ends are
    exclusive. Spans of different kinds may overlap. A word is a run of three
    letters or more outside addresses, in any case. It is a term if it shares
    ``least_seen`` documents or more with one value and its mutual information
    reaches the share ``threshold`` of the value's own; then all its places are
    spans. A value that every document has is disclosed by nothing. A missing
    text has no spans. Rows without an id are told apart by their texts, and
    repeated rows get the same spans.
    """
    rows = by_row(docs)
    matches = checkpointed(protected(rows))
    terms = checkpointed(telling_terms(rows, matches, threshold, least_seen))
    spans = (matches.union(disclosing(rows, terms)).groupBy("row")
             .agg(F.array_sort(F.collect_list(F.struct("start", "kind_order", "kind", "end"))).alias("spans")))
    return (rows.join(broadcast_if_small(checkpointed(spans)), "row", "left")
            .select("row.doc_id", "text", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")))


def sanitised(found: DataFrame) -> DataFrame:
    """Texts of ``private_spans`` with each value replaced by its kind and telling
    words removed: columns doc_id and text."""
    starts_free = F.filter("spans", lambda s: ~F.exists("spans", lambda o: (o["start"] < s["start"]) & (o["end"] > s["start"])
                                                        | (o["start"] == s["start"]) & (o["kind_order"] < s["kind_order"])))
    pieces = F.transform("outer", lambda s, i: F.concat(
        F.substring(F.col("text"), F.when(i > 0, F.get("outer", i - 1)["end"]).otherwise(0).cast("int") + 1,
                    (s["start"] - F.when(i > 0, F.get("outer", i - 1)["end"]).otherwise(0)).cast("int")),
        F.when(s["kind"] == "term", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))))
    rest = F.substring(F.col("text"), F.coalesce(F.element_at("outer", -1)["end"], F.lit(0)).cast("int") + 1, F.lit(2**31 - 1))
    return found.withColumn("outer", starts_free).select("doc_id", F.when(F.size("outer") > 0, F.concat(
        F.array_join(pieces, ""), rest)).otherwise(F.col("text")).alias("text"))


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the corpus: counts by kind, and digests of the places."""
    found = private_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.filter("spans", lambda s: s["kind"] != "term")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("spans", lambda s: s["kind_order"] == order)).cast("long").alias(f"n_{kind}")
              for order, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
