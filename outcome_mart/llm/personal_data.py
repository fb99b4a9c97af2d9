"""Personal data in texts: direct identifiers, and words that give them away.

Addresses, card and phone numbers are found by patterns and checks.  A
sanitised text can still reveal them: where a name stands beside the same
e-mail address again and again, the name alone tells whose text it is.  The
corpus shows how strongly.  If a share ``p`` of the documents with a word have
it near one identifier, then ``-log2(p)`` bits of doubt about the identifier
are left to a reader of the word.  A word that leaves one bit or less is
replaced by a general term, and one that leaves about a third of a bit or less
is removed, wherever it stands: a name tells as much in a text without the
address.  Both limits hold alike for a corpus of any size.

Every identifier is judged, also one that a single document holds.  Of the
``n`` documents with a word, ``k`` have it near the identifier; few documents
say little, so ``p`` is taken as ``(k - 1/3) / (n + 1/3)``, which the true share
exceeds with about even odds, and not as ``k / n``.  A word met once beside an
identifier that other documents hold without it is taken for chance.

Only DataFrame functions are used.  Positions count characters from 0 and
ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outcome_mart.llm.storage import stored

#: Possessive repeats and the look-behind keep long runs of letters or digits linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
KINDS = ["email", "ip", "card", "phone"]
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

NEAR = 80
#: Shares of a word's documents from which on it is replaced and removed: 1 and 0.32 bits of doubt.
GENERALISE, REMOVE = 0.5, 0.8
#: Rows and bits of the table that tells which hashes may be wanted; at most this much is broadcast.
FILTER_ROWS = 1 << 17
SPAN = "array<struct<kind: string, start: int, stop: int, value: string>>"


def spans_of(text: Column, pattern: Column | str, kind: str, offset: Column | int = 0) -> Column:
    """Every match of ``pattern`` with its position, from the lengths of the matches and of the gaps between them."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(gaps, hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))
    begin = offset if isinstance(offset, Column) else F.lit(offset)

    def step(seen: Column, x: Column) -> Column:
        start = seen.at + x.gap
        stop = start + F.length(x.hit)
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"), x.hit.alias("value"))
        return F.struct(F.coalesce(stop, start).alias("at"), F.when(x.hit.isNull(), seen.spans).otherwise(F.concat(seen.spans, F.array(span))).alias("spans"))

    empty = F.struct(begin.alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(steps, empty, step, lambda seen: seen.spans)


def _digits(span: Column) -> Column:
    return F.regexp_replace(span.value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def identifiers(text: Column) -> Column:
    """All valid e-mail and IP addresses, card and phone numbers, by kind and position."""
    found = [
        (text.contains("@"), spans_of(text, EMAIL, "email")),
        (text.rlike(r"[0-9]\.[0-9]"), F.filter(spans_of(text, IP, "ip"), lambda s: s.value.rlike(IP_PARTS))),
        (
            text.rlike("[0-9](?:[ -]?[0-9]){15}"),
            F.filter(spans_of(text, CARD, "card"), lambda s: F.when(F.length(_digits(s)).between(16, 19), _passes_luhn(_digits(s))).otherwise(False)),
        ),
        (text.contains("+"), F.filter(spans_of(text, PHONE, "phone"), lambda s: F.length(_digits(s)).between(8, 15))),
    ]
    # The cheap test first: most texts hold none of these.
    return F.concat(*[F.when(may_hold, spans).otherwise(F.array().cast(SPAN)) for may_hold, spans in found])


def _nearby(marked: DataFrame) -> DataFrame:
    """Every word within ``NEAR`` characters of an identifier."""
    rows = marked.where(F.size("spans") > 0).select("doc_id", "text_hash", "text", F.explode("spans").alias("found"))
    begin = F.greatest(F.col("found.start") - NEAR, F.lit(0))
    end = F.col("found.stop") + NEAR
    part = F.substring(F.col("text"), begin + 1, end - begin)
    entity = F.xxhash64("found.kind", "found.value").alias("entity")
    words = rows.select("doc_id", "text_hash", "found", entity, begin.alias("begin"), end.alias("end"), F.explode(spans_of(part, WORD, "word", begin)).alias("word"))
    cut = ((F.col("word.start") == F.col("begin")) & (F.col("begin") > 0)) | (F.col("word.stop") == F.col("end"))
    inside = (F.col("word.start") < F.col("found.stop")) & (F.col("word.stop") > F.col("found.start"))
    return words.where(~cut & ~inside).select("doc_id", "text_hash", "entity", F.xxhash64(F.lower("word.value")).alias("term"))


def _narrowed(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose hash ``key`` is not in the only column of ``wanted``.

    The wanted hashes set bits in a table of fixed size that goes to the
    rows, so that the others are gone before any shuffle.  Hashes that share
    a bit with a wanted one stay; the more are wanted, the more of them.
    """
    place = lambda hashed: F.pmod(hashed, F.lit(FILTER_ROWS)).cast("int")
    bit = lambda hashed: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(hashed, 58).cast("int"))
    hashed = F.col(wanted.columns[0])
    bits = stored(wanted.groupBy(place(hashed).alias("_place")).agg(F.bit_or(bit(hashed)).alias("_bits")), "wanted-bits")
    found = rows.withColumn("_key", key).join(F.broadcast(bits), place(F.col("_key")) == F.col("_place"))
    return found.where(F.col("_bits").bitwiseAND(bit(F.col("_key"))) != 0).drop("_key", "_place", "_bits")


def _occurrences(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """``words``, the spans of all disclosing words, for every row that holds any; rows alike in id and text are one."""
    row = ["doc_id", "text_hash"]
    held = texts.select(*row, F.explode(F.array_distinct(F.split("text", BETWEEN_WORDS))).alias("word"))
    term = F.xxhash64(F.lower("word"))
    told = _narrowed(held, term, weights.select("term")).withColumn("term", term).join(weights, "term")
    removed = F.col("share") >= REMOVE
    kinds = {"generalised": ~removed, "removed": removed}
    by_row = told.groupBy(*row).agg(*[F.array_join(F.collect_set(F.when(of_kind, F.col("word"))), "|").alias(kind) for kind, of_kind in kinds.items()])
    by_row = stored(by_row.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}), "words-to-find")
    # Words hold no character with a meaning in patterns.
    letter = WORD.removesuffix("++")
    spans = [
        F.when(F.col(kind) != "", spans_of(F.col("text"), F.concat(F.lit(f"(?<!{letter})(?:"), kind, F.lit(f")(?!{letter})")), kind)).otherwise(F.array().cast(SPAN))
        for kind in kinds
    ]
    told = _narrowed(texts, F.col("text_hash"), by_row.select("_hash"))
    found = told.join(by_row, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
    bare = F.transform(F.concat(*spans), lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.stop.alias("stop")))
    return found.select("_id", "_hash", bare.alias("words")).dropDuplicates(["_id", "_hash"])


def _disclosing(docs: DataFrame, near: DataFrame) -> DataFrame:
    """Every ``term`` that discloses an entity, with the greatest ``share`` of its documents that have it near one."""
    in_documents = near.select("entity", "doc_id", "text_hash").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    together = near.select("entity", "term", "doc_id", "text_hash").distinct().groupBy("entity", "term").agg(F.count("*").alias("n_both"))
    candidates = stored(together.join(in_documents, "entity"), "disclosure-candidates")
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), BETWEEN_WORDS))).alias("word"))
    terms = words.groupBy(F.xxhash64("word").alias("term")).agg(F.count("*").alias("n_term"))
    total = F.lit(docs.count())
    share = (3 * F.col("n_both") - 1) / (3 * F.col("n_term") + 1)
    # An identifier that every document holds has no information to disclose.
    tied = (F.col("n_both") > 1) | (F.col("n_entity") == 1)
    shares = candidates.where(tied & (F.col("n_entity") < total)).join(terms, "term").groupBy("term").agg(F.max(share).alias("share"))
    return shares.where(F.col("share") >= GENERALISE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` (kind, start, stop) for every row of ``docs`` (doc_id, text).

    Kinds come in the order of ``KINDS``, then ``generalised`` and
    ``removed`` for words that disclose an identifier; spans of a kind are
    in text order.  Identifiers of different kinds may overlap; disclosing
    words overlap none.  Null texts have no spans.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", identifiers(F.col("text")).alias("spans"))
    # Only texts with identifiers are read again.
    marked = stored(spans.withColumn("text", F.when(F.size("spans") > 0, F.col("text"))), "identifiers")
    near = stored(_nearby(marked), "near-identifiers")
    # Stored, its size is known: a small table goes to the words, and not the words to it.
    weights = stored(_disclosing(texts, near), "disclosing-words")
    by_row = _occurrences(texts.withColumn("text_hash", F.xxhash64("text")), weights)
    joined = marked.join(by_row, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    apart = F.filter("words", lambda w: ~F.exists("spans", lambda s: (s.start < w.stop) & (s.stop > w.start)))
    bare = F.transform("spans", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.stop.alias("stop")))
    return joined.select("doc_id", "text_hash", F.concat(bare, F.coalesce(apart, F.array())).alias("spans"))


def sanitise(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the spans ``found`` taken out of ``text``: each becomes its kind in brackets, or nothing if removed."""
    text, spans = F.coalesce(docs["text"], F.lit("")), F.array_sort(F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.stop.alias("stop"), s.kind.alias("kind"))))

    def step(seen: Column, s: Column) -> Column:
        label = F.when(s.kind == "removed", "").otherwise(F.concat(F.lit("["), s.kind, F.lit("]")))
        before = F.substring(text, seen.at + 1, F.greatest(s.start - seen.at, F.lit(0)))
        written = F.concat(seen.text, before, F.when(s.start >= seen.at, label).otherwise(""))
        return F.struct(F.greatest(seen.at, s.stop).alias("at"), written.alias("text"))

    clean = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, lambda seen: F.concat(seen.text, F.substring(text, seen.at + 1, F.length(text))))
    one = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "spans").dropDuplicates(["_id", "_hash"])
    joined = docs.join(one, docs["doc_id"].eqNullSafe(one["_id"]) & (F.xxhash64(text) == one["_hash"]), "left")
    cleaned = F.when(F.size("spans") > 0, clean).otherwise(text)
    return joined.select(*[cleaned.alias(c) if c == "text" else docs[c] for c in docs.columns])
