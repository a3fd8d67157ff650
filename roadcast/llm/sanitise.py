"""Personal data: direct identifiers, and the words that give them away.

E-mail, network and phone numbers and payment cards are found by pattern. Masking
them is not enough where other words of the text point to the same entity. The
corpus tells how strongly: a word reveals an entity if whoever reads the word knows
the entity to within one bit, and knew at least one bit less before. Such words are
generalised or removed as well, wherever they stand in the corpus. Protected are whole
identifiers and those parts that several of them share, such as the host of an address.
"""

from __future__ import annotations

import re
import string
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.llm.text import read_table
from roadcast.session import ship_package
from roadcast.sources.workspace import written

KINDS = ("email", "ip", "card", "phone")
# An e-mail address is found from its @, and a network address only from the first digit of a number, so that long
# runs of letters or digits are read once.
NAME = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_]{3,}")
WINDOW = 100  # characters on either side of an identifier whose words are tested as evidence
DISCLOSURE = 0.5  # least probability of the entity, given the word, at which the word reveals it: one bit stays hidden
LEAST_GAIN = 1.0  # bits about the entity that a reader gains from the word
DEVIATIONS = 1.645  # the probability is taken at the lower end of its 95% range
FILTER = 1 << 22  # places of the filter that passes over words which surely reveal nothing
SPANS = "array<struct<kind:string,start:long,end:long>>"
NEARBY = "array<struct<entity:string,term:string,context:long>>"


def _passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def identifiers(text: str) -> list[tuple[str, int, int, str]]:
    """kind, start, end and normalised value of each direct identifier, by start and then kind."""
    found = []
    free = 0  # where the next address may begin
    for m in DOMAIN.finditer(text):
        before = text[free:m.start()]
        name = len(before) - len(before.rstrip(NAME))
        if name:
            found.append(("email", m.start() - name, m.end(), text[m.start() - name:m.end()].lower()))
            free = m.end()
        else:
            free = m.start() + 1
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end(), m[0]))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", m.start(), m.end(), digits))
    if "+" in text:
        for m in PHONE.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 9 <= len(digits) <= 15:
                found.append(("phone", m.start(), m.end(), digits))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def protected(kind: str, value: str) -> list[str]:
    """The identifier and its parts that other identifiers may share."""
    parts = {"email": [("name", value.partition("@")[0]), ("host", value.rpartition("@")[2])],
             "ip": [("network", value.rpartition(".")[0])],
             "card": [("issuer", value[:6])],
             "phone": [("exchange", value[:-4])]}
    return [f"{name}:{part}" for name, part in [(kind, value), *parts[kind]]]


def _cover(found: list[tuple[str, int, int, str]]) -> Callable[[re.Match], bool]:
    """A test whether a word overlaps one of the identifiers."""
    starts, reach = [f[1] for f in found], [0, *accumulate((f[2] for f in found), max)]
    return lambda m: reach[bisect_left(starts, m.end())] > m.start()


def _nearby(text: str, found: list[tuple[str, int, int, str]]) -> Iterator[dict]:
    """Words around each identifier that lie in none, with a number for the surroundings."""
    covered = _cover(found)
    for kind, start, end, entity in found:
        first = max(0, start - WINDOW)
        context = zlib.crc32((text[first:start][-30:] + "\n" + text[end:end + 30]).encode("utf-8", "replace"))
        for m in WORD.finditer(text, first, min(len(text), end + WINDOW)):
            cut = (m.start() == first and first > 0 and text[first - 1].isalnum()) or (
                m.end() < len(text) and text[m.end()].isalnum())
            if not cut and not covered(m):
                yield from ({"entity": e, "term": m[0].lower(), "context": context} for e in protected(kind, entity))


def _detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    near = pa.list_(pa.struct([("entity", pa.string()), ("term", pa.string()), ("context", pa.int64())]))
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            part, spans, entities, terms = batch.slice(first, 256), [], [], []
            for text in part.column("text").to_pylist():
                found = identifiers(text or "")
                spans.append([dict(zip(("kind", "start", "end"), f)) for f in found])
                entities.append(sorted({e for kind, _, _, value in found for e in protected(kind, value)}))
                terms.append(list(_nearby(text or "", found)))
            yield pa.RecordBatch.from_arrays(
                [*map(part.column, ("row", "doc_id", "digest")), pa.array(spans, span),
                 pa.array(entities, pa.list_(pa.string())), pa.array(terms, near)],
                ["row", "doc_id", "digest", "spans", "entities", "nearby"])


def _occurrences(places: bytes):
    """Rows (doc_id, digest, term, start, end) for every word outside identifiers that passes the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = lambda word: places[zlib.crc32(word.encode("utf-8", "replace")) % FILTER]
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = []
                for doc_id, digest, text in zip(*(c.to_pylist() for c in batch.slice(first, 256).select(
                        ["doc_id", "digest", "text"]).columns)):
                    wanted = {word for word in set(WORD.findall(text or "")) if passes(word.lower())}
                    if wanted:
                        covered = _cover(identifiers(text))
                        rows += [(doc_id, digest, m[0].lower(), m.start(), m.end()) for m in WORD.finditer(text)
                                 if m[0] in wanted and not covered(m)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, kind) for values, kind in zip(zip(*rows), (
                            pa.int64(), pa.binary(), pa.string(), pa.int64(), pa.int64()))],
                        ["doc_id", "digest", "term", "start", "end"])

    return run


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per word, summed over a block of documents before they are shuffled."""
    counts: Counter = Counter()

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          ["term", "documents"])

    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            for text in batch.slice(first, 256).column("text").to_pylist():
                counts.update({word.lower() for word in set(WORD.findall(text or ""))})
            if len(counts) > 1 << 19:
                yield flush()
                counts.clear()
    if counts:
        yield flush()


def _least_share(hits: Column, tries: Column) -> Column:
    """Lower end of the range (Wilson's) in which the true share of hits lies."""
    share, spread = hits / tries, F.lit(DEVIATIONS ** 2) / tries
    return (share + spread / 2 - F.sqrt(spread * (share * (1 - share) + spread / 4))) / (1 + spread)


def revealing_terms(found: DataFrame, docs: DataFrame, least: float = DISCLOSURE) -> DataFrame:
    """entity, term and disclosure: how likely the entity is at least, given the term; only terms that reveal it.

    The probability comes from counts over the whole corpus: surroundings in which
    term and entity meet, against documents that have the term without the
    entity. Copies of one text share their surroundings, so they count once. The
    corpus' size enters only where it is asked whether the term tells more than
    was known before, so the rule doesn't loosen as the corpus grows.
    """
    total = float(max(docs.count(), 1))
    entities = found.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("with_entity"))
    # Even a term that only occurs with the entity needs this many surroundings to pass.
    fewest = DEVIATIONS ** 2 * least / (1 - least)
    pairs = written(found.select("row", F.explode("nearby").alias("n")).groupBy("n.entity", "n.term").agg(
        F.count_distinct("row").alias("both"), F.count_distinct("n.context").alias("contexts"))
        .where(F.col("contexts") >= fewest), "entity-terms")
    counts = (docs.select("text").mapInArrow(_term_counts, "term string, documents long")
              .join(pairs.select("term").distinct(), "term", "left_semi")
              .groupBy("term").agg(F.sum("documents").alias("with_term")))
    disclosure = _least_share(F.col("contexts"), F.col("contexts") + F.col("with_term") - F.col("both"))
    gain = F.log2(F.col("disclosure") * total / F.col("with_entity"))
    return (pairs.join(counts, "term").withColumn("disclosure", disclosure).where(F.col("disclosure") >= least)
            .join(entities, "entity").where(gain >= LEAST_GAIN).select("entity", "term", "disclosure"))


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text and the text's digest; rows that agree in doc_id and digest have the same spans."""
    return docs.select("doc_id", "text", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))


def _marked(docs: DataFrame, threshold: float) -> DataFrame:
    """doc_id, digest, base and spans of every row."""
    ship_package(docs.sparkSession)
    found = written(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _detect, f"row long, doc_id long, digest binary, spans {SPANS}, entities array<string>, nearby {NEARBY}"), "identifiers")
    terms = written(revealing_terms(found, docs, threshold).select("term").distinct(), "revealing-terms")
    order = lambda spans: F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"),
        s["kind"].alias("kind"), s["end"].alias("end")))), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    # The filter's size is fixed, however many terms there are; what it lets through is joined with the terms.
    places = bytearray(FILTER)
    for place, in terms.select(F.crc32(F.col("term").cast("binary")) % FILTER).distinct().toLocalIterator():
        places[place] = 1
    if not any(places):
        return found.select("doc_id", "digest", order(F.col("spans")).alias("base"), order(F.col("spans")).alias("spans"))
    extra = (docs.mapInArrow(_occurrences(bytes(places)), "doc_id long, digest binary, term string, start long, end long")
             .join(terms, "term").groupBy(F.col("doc_id").alias("of"), F.col("digest").alias("of_digest"))
             .agg(F.collect_set(F.struct(F.lit("term").alias("kind"), "start", "end")).alias("terms")))
    return found.join(extra, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("of_digest")), "left").select(
        "doc_id", "digest", order(F.col("spans")).alias("base"),
        order(F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", "terms"))).alias("spans"))


def personal_spans(docs: DataFrame, threshold: float = DISCLOSURE) -> DataFrame:
    """doc_id, base (direct identifiers) and spans (these and the revealing words), each sorted by start.

    A word that reveals an entity is marked wherever it occurs, also far from
    the identifier and in documents without it. Positions are code points, the
    end exclusive. A null or empty text has no spans. There is one row per input
    row, also where rows repeat a doc_id or have none.
    """
    return _marked(_keyed(docs), threshold).drop("digest")


def _replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            parts, at = [], 0
            for s in spans or ():
                if s["start"] >= at:
                    word = text[s["start"]:s["end"]]
                    general = "[NUMBER]" if word.isdigit() else "[NAME]" if word[0].isupper() else ""
                    parts += [text[at:s["start"]], general if s["kind"] == "term" else f"[{s['kind'].upper()}]"]
                at = max(at, s["end"])
            texts.append(None if text is None else "".join(parts) + text[at:])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])


def sanitised(docs: DataFrame) -> DataFrame:
    """doc_id and the text with identifiers replaced by their kind, and revealing words generalised or removed."""
    docs = _keyed(docs)
    spans = _marked(docs, DISCLOSURE).dropDuplicates(["doc_id", "digest"]).select(
        F.col("doc_id").alias("of"), F.col("digest").alias("of_digest"), "spans")
    return (docs.join(spans, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("of_digest")), "left")
            .select("doc_id", "text", "spans").mapInArrow(_replaced, "doc_id long, text string"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts, a digest of the direct identifiers and all spans."""
    found = personal_spans(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed("base"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))
