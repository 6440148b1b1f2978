"""Personal data in texts: entities found by pattern, and the terms that give them away.

A term that shares many documents with one person's phone number, and hardly stands
anywhere else, still names that person when the number is gone. How much a term
discloses is measured over the whole corpus as the information it gives about the
entity; terms above the thresholds are treated like the entity itself, wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwise.llm.tables import free_names
from orderwise.session import stored

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
ORDER = {kind: k for k, kind in enumerate((*KINDS, TERM))}

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^ \t-\r]+")
EDGE = ".,;:!?\"'()[]{}<>|*#&$%"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(done, at + 1))


def luhn(digits: str) -> bool:
    """Whether the last digit fits the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def entities(text: str) -> list[tuple[int, str, int, str]]:
    """``start, kind, end, value`` of all entities of a text in order; ``value`` is free of separators."""
    found = [(a, "email", b, text[a:b].lower()) for a, b in _emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), "ip", m.end(), m[0]))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), "card", m.end(), digits))
    for m in PHONE.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 9 <= len(digits) <= 15:
            found.append((m.start(), "phone", m.end(), digits))
    return sorted(found, key=lambda x: (x[0], ORDER[x[1]]))


def _term(word: str) -> str:
    return word.strip(EDGE).lower()


def _hashed(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value) - (1 << 63)


def _free_terms(text: str) -> set[str]:
    """The terms of a text outside all entities."""
    found, free, k = entities(text), set(), 0
    for m in WORD.finditer(text):  # words and entities are both in order
        while k < len(found) and found[k][2] <= m.start():
            k += 1
        if k == len(found) or found[k][0] >= m.end():
            free.add(_term(m[0]))
    return free - {""}


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))


def _scan(docs: DataFrame) -> DataFrame:
    """``id, base, entities``: the spans of all entities, and a hash of each distinct one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, hashes = [], []
            for text in batch.column(1).to_pylist():
                found = entities(text or "")
                spans.append([{"start": a, "rank": ORDER[kind], "kind": kind, "end": b} for a, kind, b, _ in found])
                hashes.append(list({_hashed(f"{kind}:{value}") for _, kind, _, value in found}))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS), pa.array(hashes, pa.list_(pa.int64()))], names=["id", "base", "entities"])

    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, base array<struct<start:int,rank:int,kind:string,end:int>>, entities array<long>")


def _terms(texts: DataFrame) -> DataFrame:
    """``id, terms``: hashes of the distinct terms of each text outside its entities."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [[_hashed(t) for t in _free_terms(text or "")] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.int64()))], names=["id", "terms"])

    return texts.mapInArrow(run, f"id {texts.schema[0].dataType.simpleString()}, terms array<long>")


def _occurrences(texts: DataFrame) -> DataFrame:
    """``id, term_hash, start, end`` of every word, without the punctuation around it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column(1).to_pylist()):
                hashes, starts, ends = [], [], []
                for m in WORD.finditer(text or ""):
                    if term := _term(m[0]):
                        hashes.append(_hashed(term))
                        starts.append(m.end() - len(m[0].lstrip(EDGE)))
                        ends.append(m.start() + len(m[0].rstrip(EDGE)))
                ids = batch.column(0).take(pa.array([row] * len(hashes), pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(hashes, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], names=["id", "term_hash", "start", "end"])

    return texts.mapInArrow(run, f"id {texts.schema[0].dataType.simpleString()}, term_hash long, start int, end int")


def _document_counts(texts: DataFrame) -> DataFrame:
    """``term_hash, n``: in how many documents each term occurs, summed per task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            keys = [_hashed(t) for t in seen]
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(seen.values(), pa.int64())], names=["term_hash", "n"])

        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update({_term(w) for w in set(WORD.findall(text))} if text else ())
                if len(seen) > 500_000:
                    yield out()
                    seen.clear()
        yield out()

    return texts.mapInArrow(run, "term_hash long, n long").groupBy("term_hash").agg(F.sum("n").alias("n_term"))


def _telling(texts: DataFrame, found: DataFrame, least_documents: int, least_share: float, least_bits: float) -> DataFrame:
    """``term_hash`` of the terms that disclose an entity."""
    held = found.select("id", F.explode("entities").alias("entity"))
    # A term shares no more documents with an entity than the entity has.
    frequent = stored(held.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= least_documents), "entities")
    if frequent.isEmpty():
        return frequent.select(F.col("entity").alias("term_hash"))
    held = stored(held.join(frequent.select("entity"), "entity"), "entities")
    own = _terms(texts.join(held.select(F.col("id").alias(texts.columns[0])).distinct(), texts.columns[0], "left_semi"))
    pairs = own.join(held, "id").select("entity", F.explode("terms").alias("term_hash"))
    together = stored(pairs.groupBy("term_hash", "entity").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= least_documents), "terms")
    total = found.agg(F.count("*").alias("n_all"))
    known = together.join(_document_counts(texts.select(texts.columns[1])), "term_hash").join(frequent, "entity").join(F.broadcast(total))
    bits = F.log2(F.col("n_both") * F.col("n_all") / (F.col("n_term") * F.col("n_entity")))
    return known.where((F.col("n_both") >= least_share * F.col("n_term")) & (bits >= least_bits)).select("term_hash").distinct()


def find(
    docs: DataFrame, least_documents: int = 5, least_share: float = 0.8, least_bits: float = 4.0, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``id, spans`` per document: ``kind, start, end`` in code points, ordered by start and kind.

    Besides emails, IP addresses, payment cards and phone numbers, ``term`` spans mark
    every occurrence of a word that discloses an entity, also in documents without it: at least
    ``least_documents`` documents have both, ``least_share`` of the term's documents are
    among them, and the term gives ``least_bits`` of information about the entity.
    Counts cover all documents. A null text is empty.
    """
    texts = docs.select(id_column, text)
    found = stored(_scan(texts), "personal-data")
    telling = stored(_telling(texts, found, least_documents, least_share, least_bits), "terms")
    spans = F.col("base")
    if not telling.isEmpty():
        term = F.struct("start", F.lit(ORDER[TERM]).alias("rank"), F.lit(TERM).alias("kind"), "end")
        extra = _occurrences(texts).join(telling, "term_hash").groupBy("id").agg(F.collect_set(term).alias("extra"))
        found = found.join(extra, "id", "left")
        apart = lambda t: ~F.exists("base", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"]))
        spans = F.concat("base", F.filter(F.coalesce("extra", F.array().cast(found.schema["base"].dataType)), apart))
    return found.select(
        F.col("id").alias(id_column),
        F.transform(F.array_sort(spans), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"),
    )


def sanitise(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``docs`` with every entity generalised to its kind, as ``[email]``, and every disclosing term removed."""
    its, found = free_names(docs, "id_of_spans", "spans")
    spans = find(docs, id_column=id_column, text=text, **settings).select(F.col(id_column).alias(its), F.col("spans").alias(found))
    joined = docs.join(spans, F.col(id_column) == F.col(its), "left").drop(its)
    schema = joined.drop(found).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value, marks in zip(batch.column(text).to_pylist(), batch.column(found).to_pylist()):
                parts, done = [], 0
                for s in marks or ():
                    if s["start"] >= done:
                        parts += [value[done : s["start"]], "" if s["kind"] == TERM else f"[{s['kind']}]"]
                    done = max(done, s["end"])
                texts.append(None if value is None else "".join(parts) + value[done:])
            rows = batch.drop_columns([found])
            yield rows.set_column(rows.schema.get_field_index(text), text, pa.array(texts, pa.string()))

    return joined.mapInArrow(run, schema)
