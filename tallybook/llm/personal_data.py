"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers, secrets, and identifiers like them.

Method: bootstrapping. Exact rules find the seeds, whose surroundings are candidates for
lexical patterns: the two words before an identifier, or the words on both sides of it.
Patterns and the identifiers they surround form a graph. Spark scores it in rounds: a pattern
is as good as the share of its identifiers known to be of one kind, and identifiers of no known
kind that good patterns surround become known in turn. Patterns that end up with high confidence
then mark identifiers that no rule knows, such as a phone number without a country code after
"call me at".
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.storage import stored
from tallybook.llm.words import column_or_null

#: Kinds in the order in which spans are listed. Secrets have no rule of their own that counts by itself.
KINDS = ("email", "ip", "card", "phone", "secret")

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Also matches numbers with too few parts, so that a long row of digits is read once only.
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: A word with a digit, and what may stand around an identifier in it.
_NUMBERED = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")
_AROUND = "\"'`()[]{}<>.,;:!?*#$%&|="
_SECRET = re.compile(r"[A-Za-z0-9+/_-]{32,}={0,2}")

#: Words of the surroundings are looked for within this many characters.
_REACH = 80

_DIGITS = re.compile("[0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    begin, at = 0, text.find("@")
    while at >= 0:
        before = text[begin:at]
        start = begin + len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        begin = found.end() if found else at + 1
        at = text.find("@", begin)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for found in _IP.finditer(text):
        if found[1]:
            parts = [p.lstrip("0") for p in found[0].split(".")]
            if all(len(p) <= 3 and int(p or "0") <= 255 for p in parts):
                yield found.span()


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _numbers(pattern: re.Pattern, text: str, low: int, high: int) -> Iterator[tuple[int, int, str]]:
    for found in pattern.finditer(text):
        digits = "".join(_DIGITS.findall(found[0]))
        if low <= len(digits) <= high:
            yield *found.span(), digits


def seeds(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all that the exact rules find, by kind and start."""
    out = [("email", *s) for s in _emails(text)] if "@" in text else []
    out += [("ip", *s) for s in _ips(text)]
    out += [("card", a, b) for a, b, digits in _numbers(_CARD, text, 13, 19) if _luhn(digits)]
    out += [("phone", a, b) for a, b, _ in _numbers(_PHONE, text, 9, 15)] if "+" in text else []
    return out


def others(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str | None, int, int]]:
    """Identifiers beside the known spans: words of 6 characters or more with 4 digits or more.

    Long mixed ones are seeds of the kind "secret", all others have no kind yet.
    """
    out, taken, i = [], sorted((a, b) for _, a, b in known), 0
    for found in _NUMBERED.finditer(text):
        word = found[0]
        start = found.start() + len(word) - len(word.lstrip(_AROUND))
        end = found.end() - len(word) + len(word.rstrip(_AROUND))
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if end - start < 6 or (i < len(taken) and taken[i][0] < end) or sum(map(len, _DIGITS.findall(text, start, end))) < 4:
            continue
        value = text[start:end]
        secret = _SECRET.fullmatch(value) and not value.isdigit()
        out.append(("secret" if secret else None, start, end))
    return out


def patterns(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns around a span, with ``_`` in its place."""
    left, right = text[max(0, start - _REACH) : start], text[end : end + _REACH]
    before, after = left.split(), right.split()
    if before and not left[-1].isspace():
        before.pop()
    if after and not right[0].isspace():
        after.pop(0)
    before = [_DIGITS.sub("0", w.lower()).strip("!*#$%&|") for w in before[-2:]]
    out = [" ".join([*before, "_"])] if len(before) == 2 and all(before) else []
    if before and after and before[-1][:1].isalpha():
        out.append(f"{before[-1]} _ {_DIGITS.sub('0', after[0].lower()).strip('!*#$%&|')}")
    return out


def learn_patterns(docs: DataFrame, rounds: int = 3, min_support: int = 10, min_confidence: float = 0.9, min_share: float = 1e-5) -> DataFrame:
    """pattern, kind, confidence and support of the patterns that surround identifiers of one kind.

    A pattern counts if it surrounds at least min_support different identifiers and at least
    min_share of all pairs of a pattern and an identifier. So there are at most 1 / min_share patterns, however
    large the corpus is. Its confidence is the share of its identifiers that are of the kind, one
    more being counted against it.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                known = seeds(text)
                for kind, start, end in known + others(text, known):
                    rows += [(p, text[start:end], kind) for p in patterns(text, start, end)]
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["pattern", "value", "kind"])

    texts = docs.select(column_or_null(docs, "text").alias("text")).filter("text IS NOT NULL")
    graph = stored(texts.mapInArrow(pairs, "pattern string, value string, kind string")
                   .groupBy("pattern", F.xxhash64("value").alias("value")).agg(F.min("kind").alias("kind")), "identifier_patterns")
    least = max(min_support, min_share * graph.count())
    totals = graph.groupBy("pattern").agg(F.count(F.lit(1)).alias("support")).filter(F.col("support") >= least)
    frequent = F.broadcast(stored(totals, "frequent_patterns"))
    graph = graph.join(frequent, "pattern")
    scored, known = None, graph.filter("kind IS NOT NULL").select("pattern", "support", "kind", F.lit(1.0).alias("sure"))
    for turn in range(rounds):
        share = F.sum("sure") / (F.col("support") + 1)
        scored = stored(known.groupBy("pattern", "support", "kind").agg(share.alias("confidence"))
                        .filter(F.col("confidence") >= min_confidence / (1 if turn == rounds - 1 else 2)), "pattern_scores")
        # An identifier is as sure as it is unlikely that all of its patterns are wrong.
        wrong = F.exp(F.sum(F.log1p(-F.col("confidence"))))
        reached = (graph.filter("kind IS NULL").drop("kind", "support").join(F.broadcast(scored), "pattern")
                   .groupBy("value", "kind").agg((1 - wrong).alias("sure"))
                   .groupBy("value").agg(F.max(F.struct("sure", "kind")).alias("best")).select("value", "best.*"))
        known = (graph.filter("kind IS NOT NULL").select("pattern", "support", "kind", F.lit(1.0).alias("sure"))
                 .union(graph.filter("kind IS NULL").drop("kind").join(reached, "value").select("pattern", "support", "kind", "sure")))
    return scored.select("pattern", "kind", "confidence", "support")


def find_personal_data(docs: DataFrame, learned: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end, learned) of every document, by kind and start.

    Positions count code points, the end is exclusive. Spans of the exact rules are all there;
    ``learned`` marks those that the learned patterns add, which never overlap the others. learned: the
    result of learn_patterns, sent to every task. A NULL text has no spans; repeated rows
    and NULL ids are kept as they are; other columns are ignored.
    """
    best: dict[str, tuple[float, str]] = {}
    for row in learned.collect():
        best[row["pattern"]] = max(best.get(row["pattern"], (0.0, "")), (row["confidence"], row["kind"]))
    sent = docs.sparkSession.sparkContext.broadcast(best)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("learned", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                known = seeds(text or "")
                spans = [(KINDS.index(kind), a, b, False) for kind, a, b in known]
                for _, a, b in others(text or "", known):
                    hits = [sent.value[p] for p in patterns(text, a, b) if p in sent.value]
                    if hits:
                        spans.append((KINDS.index(max(hits)[1]), a, b, True))
                out.append([{"kind": KINDS[k], "start": a, "end": b, "learned": new} for k, a, b, new in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(span))], ["doc_id", "spans"])

    rows = docs.select("doc_id", column_or_null(docs, "text").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long,learned:boolean>>")
