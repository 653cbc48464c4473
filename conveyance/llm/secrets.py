"""Secrets in text: fixed formats, and strings too random to be names.

Fixed patterns find assigned passwords and tokens, access keys and long hex strings. For
everything else, two Markov models over character pairs are learned from labelled strings:
one of random strings, one of ordinary words and identifiers. A long string is a secret if
the first explains it far better than the second.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
STRING = "[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
# Documents that the ordinary words are learned from.
SAMPLE_DOCUMENTS = 2_000
# Log-likelihood ratio from which a string counts as random.
LEAST_RATIO = 12.0
PRIOR_PAIRS = 10.0


def labelled_strings(documents: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``string`` and ``is_random``: words of at most ``limit`` documents as ordinary strings, and their
    digests in base64 as random ones."""
    chosen = (documents.select(F.col("doc_id").alias("chosen")).orderBy(F.xxhash64("chosen"), "chosen").limit(limit))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen"))
    ordinary = (sample.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_-]{6,}"), F.lit(0))).alias("string"))
                .distinct())
    return ordinary.select(F.explode(F.array(
        F.struct("string", F.lit(False).alias("is_random")),
        F.struct(F.base64(F.unhex(F.sha2("string", 256))).alias("string"), F.lit(True).alias("is_random")))).alias("row")).select("row.*")


@dataclass
class RandomnessModel:
    """For each pair of characters of ``ALPHABET``, by how much it speaks for a random string."""

    ratios: list[float]

    def score(self, string: Column) -> Column:
        """The log-likelihood ratio of a string of these characters."""
        table = F.expr(f"cast(split('{','.join(f'{x:.3f}' for x in self.ratios)}', ',') as array<float>)")
        place = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
        pairs = F.zip_with(place, F.slice(place, 2, F.length(string)), lambda a, b: F.get(table, a * len(ALPHABET) + b))
        return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + F.coalesce(x.cast("double"), F.lit(0.0)))


def fit_randomness(strings: DataFrame) -> RandomnessModel:
    """Learn both models from rows of ``string`` and ``is_random``.

    How likely a character follows another is smoothed towards how common it is at all, which
    counts for ``PRIOR_PAIRS`` pairs. The driver receives a row for each pair of characters.
    """
    size = len(ALPHABET)
    letters = F.split("string", "")
    couples = F.zip_with(letters, F.slice(letters, 2, F.length("string")), lambda a, b: F.concat(a, b))
    pairs = (strings.select("is_random", F.explode(couples).alias("pair"))
        .where(F.length("pair") == 2).groupBy("pair").agg(
            F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary")))
    alphabet = F.lit(ALPHABET)
    counts = strings.sparkSession.range(size ** 2).select(
        "id", F.substr(alphabet, F.expr(f"cast(id div {size} + 1 as int)"), F.lit(1)).alias("first"),
        F.substr(alphabet, F.expr(f"cast(id % {size} + 1 as int)"), F.lit(1)).alias("second"))
    counts = counts.join(pairs, F.concat("first", "second") == F.col("pair"), "left").fillna(0, ["random", "ordinary"])
    before, after, every = Window.partitionBy("first"), Window.partitionBy("second"), Window.partitionBy()

    def likely(kind: str) -> Column:
        common = (F.sum(kind).over(after) + 1) / (F.sum(kind).over(every) + size)
        return (F.col(kind) + PRIOR_PAIRS * common) / (F.sum(kind).over(before) + PRIOR_PAIRS)

    rows = counts.select("id", F.log(likely("random") / likely("ordinary")).alias("ratio")).orderBy("id").collect()
    return RandomnessModel([r["ratio"] for r in rows])


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, all up to it combined; twice as many with each step over the array.

    The second value given to ``combine`` is null where nothing lies so far back.
    """
    steps = F.array(*[F.lit(1 << k) for k in range(31)])
    return F.element_at(F.transform(F.array(values), lambda v: F.aggregate(
        F.filter(steps, lambda step: step < F.size(v)), v,
        lambda done, step: F.transform(done, lambda x, i: combine(x, F.get(done, i - step))))), 1)


def _found(text: str, pattern: str) -> Column:
    """Start and end of each match in code points, its string, and where it starts and ends in bytes. What lies
    between matches gives their places; most texts have none and are only searched once."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, hit: F.struct(
        hit.alias("hit"), (F.length(gap) + F.length(hit)).alias("length"), (F.octet_length(gap) + F.octet_length(hit)).alias("bytes")))

    def places(parts: Column) -> Column:
        ends, last_bytes = (_running(F.transform(parts, lambda x: x[size]), lambda x, before: x + F.coalesce(before, F.lit(0)))
                            for size in ("length", "bytes"))
        placed = F.zip_with(ends, last_bytes, lambda end, last: F.struct(end.alias("end"), last.alias("last")))
        return F.zip_with(parts, placed, lambda x, at: F.struct(
            (at["end"] - F.length(x["hit"])).alias("start"), at["end"].alias("end"), x["hit"].alias("hit"),
            (at["last"] - F.octet_length(x["hit"])).alias("first_byte"), at["last"].alias("last_byte")))

    # The text behind the last match has no match of its own.
    hits = F.transform(F.array(F.filter(parts, lambda x: x["hit"].isNotNull())), places)
    none = F.array().cast("array<struct<start: int, end: int, hit: string, first_byte: int, last_byte: int>>")
    return F.when(F.col(text).rlike(pattern), F.element_at(hits, 1)).otherwise(none)


def _apart(spans: Column) -> Column:
    """Sorted spans without the random strings that overlap a span of another kind."""
    def fixed(x: Column, place: str, otherwise: int) -> Column:
        return F.when(x["rank"] < 3, x[place]).otherwise(F.lit(otherwise))

    last_end = _running(F.transform(spans, lambda x: fixed(x, "end", 0)), F.greatest)
    next_start = F.reverse(_running(F.reverse(F.transform(spans, lambda x: fixed(x, "start", 2 ** 31 - 1))), F.least))
    around = F.zip_with(last_end, next_start, lambda end, start: F.struct(end.alias("end"), start.alias("start")))
    free = F.zip_with(spans, around, lambda x, fixed: F.when(
        (x["rank"] < 3) | ((fixed["end"] <= x["start"]) & (fixed["start"] >= x["end"])), x))
    return F.filter(free, lambda x: x.isNotNull())


def find_secrets(documents: DataFrame, model: RandomnessModel, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Add ``secrets`` to every document: its spans (``start``, ``rank`` of the kind, ``end``, and the same places in
    bytes, ``first_byte`` and ``last_byte``) in order.

    Places count from 0 and ends are exclusive; ``start`` and ``end`` count code points. An assigned value needs 8
    characters, an access key 16, a hex string 32, and a random string 20. Random strings within or across other
    spans are left out. A null text has no spans. Columns named ``secrets`` are replaced. The time for a text grows
    little faster than its length and its number of spans.
    """
    whole = documents.withColumn("secrets", F.coalesce(F.col("text").cast("string"), F.lit("")))
    assign = F.filter(_found("secrets", ASSIGN), lambda x: F.length(F.regexp_extract(x["hit"], ASSIGN, 2)) >= 8)

    def spans(found: Column, rank: int) -> Column:
        return F.transform(found, lambda x: F.struct(
            x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"),
            x["first_byte"].alias("first_byte"), x["last_byte"].alias("last_byte")))

    random = F.filter(_found("secrets", STRING), lambda x: model.score(x["hit"]) >= least_ratio)
    found = F.array_sort(F.concat(
        spans(assign, 0), spans(_found("secrets", ACCESS), 1), spans(_found("secrets", HEX), 2), spans(random, 3)))
    return whole.withColumn("secrets", F.element_at(F.transform(F.array(found), _apart), 1))


def span_text(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(
        ":", F.element_at(kinds, x["rank"] + 1), x["start"], x["end"])), ",")


def secret_report(documents: DataFrame, **options) -> DataFrame:
    """Per document: the number of spans of each fixed kind, a digest of these spans, and all spans."""
    found = find_secrets(documents, fit_randomness(labelled_strings(documents)), **options)

    def many(rank: int) -> Column:
        return F.size(F.filter("secrets", lambda x: x["rank"] == rank)).cast("long")

    return found.select("doc_id", many(0).alias("n_assign"), many(1).alias("n_access"), many(2).alias("n_hex"),
                        F.sha2(span_text(F.filter("secrets", lambda x: x["rank"] < 3)), 256).alias("base_sha256"),
                        span_text(F.col("secrets")).alias("spans"))


def without_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """All documents, with every secret in their texts replaced by ``mask``; other texts stay as they are."""
    columns = [documents[c].alias(str(k)) for k, c in enumerate(documents.columns)]
    texts = documents.select(*columns, F.col("text").cast("string").alias("text"))
    found = find_secrets(texts, fit_randomness(labelled_strings(documents)))

    def cut(spans: Column, text: Column) -> Column:
        ends = _running(F.transform(spans, lambda x: x["last_byte"]), F.greatest)
        starts = F.transform(spans, lambda x: x["first_byte"])
        kept = F.zip_with(F.concat(F.array(F.lit(0)), ends), F.concat(starts, F.array(F.octet_length(text))), lambda end, start:
                          F.when(start >= end, F.substring(text, end + 1, start - end).cast("string")))
        return F.array_join(kept, mask)

    # Bytes can be cut at any place without reading what lies before it.
    whole = F.array(F.struct("secrets", F.encode("text", "UTF-8").alias("bytes")))
    cut_text = F.element_at(F.transform(whole, lambda x: cut(x["secrets"], x["bytes"])), 1)
    masked = F.when(F.size("secrets") > 0, cut_text).otherwise(F.col("text"))
    return found.select(*((masked if c == "text" else F.col(str(k))).alias(c) for k, c in enumerate(documents.columns)))
