"""Find secrets in texts by their shape and by how random they look.

Three patterns find assigned passwords and keys (``assign``), cloud access keys
(``access``) and long hexadecimal strings (``hex``).  Long tokens that no
pattern names are compared under two character Markov models, one of random
strings and one of ordinary identifiers: a token whose log-likelihood ratio
passes ``MIN_RATIO`` is a secret too (``random``).  Both models are counted over
the whole corpus, with the pattern's findings as the labelled random strings
and all other long tokens as the ordinary ones.

All work is done by column expressions.  The models are one table of 128 by 128
log ratios, whatever the corpus.

Defined cases: a null text is empty and has no secrets; without any labelled
string the models know nothing and only the patterns count; repeated rows and
ids are judged each by its own text.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm import frames

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
MIN_ASSIGNED = 8
MIN_RATIO = math.log(10_000)  # one secret is expected in so many long tokens
SMOOTHING = 50
UNSEEN = {True: 0.5, False: 0.01}  # share of random and of ordinary strings that the samples do not resemble
_CLASSES = {"digit": 10, "lower": 26, "upper": 26, "other": 6}  # kinds of characters and how many there are
_SPAN = "array<struct<start:bigint,kind:int,end:bigint>>"
_SPANS = "_secret_spans"
BLOCK = 128  # items that one step of a walk over an array takes


def _class(code: int) -> str:
    x = chr(code)
    return "digit" if x.isdigit() else "lower" if x.islower() else "upper" if x.isupper() else "other"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _scan(items: Column, begin: dict[str, Column], step: Callable[[Column, Column], tuple[dict[str, Column], Column]]) -> Column:
    """Walk an array with a running state and return all spans that the steps give.

    Appending to an array copies it, so spans are gathered in blocks; the time for
    an array of n items grows with n * ``BLOCK`` rather than with its square.
    """
    def state(values: dict[str, Column], **more: Column) -> Column:
        return F.struct(*(x.alias(name) for name, x in (values | more).items()))

    def add(own: Column, x: Column) -> Column:
        values, spans = step(own, x)
        return state(values, out=F.concat(own["out"], spans))

    def walk(items: Column) -> Column:
        return F.flatten(F.aggregate(
            F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")),
            state(begin, done=F.array().cast(f"array<{_SPAN}>")),
            lambda all_, i: F.aggregate(
                F.slice(items, i * BLOCK + 1, BLOCK), state({x: all_[x] for x in begin}, out=_no_spans()), add,
                lambda own: state({x: own[x] for x in begin}, done=F.concat(all_["done"], F.array(own["out"])))))["done"])

    return _once(items, lambda x: F.when(F.size(x) > 0, walk(x)).otherwise(_no_spans()))


def _no_spans() -> Column:
    return F.array().cast(_SPAN)


def _span(start: Column, kind: int, end: Column) -> Column:
    return F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))).cast(_SPAN)


def _matches(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column] | None = None, group: int = 0) -> Column:
    """Code point spans of all matches, leftmost first; ``keep`` tells from a match's ``group`` if it counts."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    kept = F.transform(values, keep or (lambda _: F.lit(True)))
    pieces = F.zip_with(F.zip_with(F.split(text, pattern, -1), found, lambda gap, x: F.struct(
        F.length(gap).alias("gap"), F.length(x).alias("size"))), kept, lambda x, counts: F.struct(
            x["gap"].alias("gap"), x["size"].alias("size"), counts.alias("counts")))

    def step(state: Column, x: Column) -> tuple[dict[str, Column], Column]:
        start = state["at"] + x["gap"]
        end = start + x["size"]  # null for what follows the last match
        return {"at": end}, F.when(x["counts"], _span(start, kind, end)).otherwise(_no_spans())

    return F.when(text.rlike(pattern), _scan(pieces, {"at": F.lit(0).cast("long")}, step)).otherwise(_no_spans())


def _assigned(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))


def _by_pattern(text: Column) -> Column:
    return F.concat(_matches(text, ASSIGN, 0, lambda x: F.length(x) >= MIN_ASSIGNED, 2),
                    _matches(text, ACCESS, 1), _matches(text, HEX, 2))


def _apart(tokens: Column, named: Column) -> Column:
    """The spans of ``tokens``, which do not overlap each other, that overlap none of ``named``.

    In order of start, a token waits until the next one shows that no later span can reach it.
    """
    last = _span(F.lit(2 ** 62), 3, F.lit(2 ** 62))

    def step(state: Column, x: Column) -> tuple[dict[str, Column], Column]:
        token = x["kind"] == 3
        waits = F.when(token, state["covered"] <= x["start"]).otherwise(state["waits"] & (x["start"] >= state["end"]))
        return ({"covered": F.when(token, state["covered"]).otherwise(F.greatest(state["covered"], x["end"])),
                 "waits": waits, "start": F.when(token, x["start"]).otherwise(state["start"]),
                 "end": F.when(token, x["end"]).otherwise(state["end"])},
                F.when(token & state["waits"], _span(state["start"], 3, state["end"])).otherwise(_no_spans()))

    zero = F.lit(0).cast("long")
    return _scan(F.array_sort(F.concat(tokens, named, last)),
                 {"covered": zero, "waits": F.lit(False), "start": zero, "end": zero}, step)


def randomness_model(docs: DataFrame) -> list[float]:
    """Log ratios of character transitions, random over ordinary, at ``128 * first + second``.

    Rare transitions lean on those between kinds of characters (digits, small
    and large letters), so that random strings of other alphabets stand out too.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<string>")
    named = F.concat(
        F.when(text.rlike(ASSIGN), F.filter(_assigned(text), lambda x: F.length(x) >= MIN_ASSIGNED)).otherwise(none),
        F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)), F.regexp_extract_all(text, F.lit(HEX), F.lit(0)))
    rest = F.when(F.size("named") > 0, F.regexp_replace("text", f"{ASSIGN}|{ACCESS}|{HEX}", " ")).otherwise(F.col("text"))
    tokens = F.regexp_extract_all(rest, F.lit(TOKEN), F.lit(0))
    samples = docs.select(text.alias("text"), named.alias("named")).select(F.explode(F.concat(
        F.transform("named", lambda x: F.struct(F.lit(True).alias("secret"), x.alias("token"))),
        F.transform(tokens, lambda x: F.struct(F.lit(False).alias("secret"), x.alias("token"))))).alias("x"))
    letters = F.split("x.token", "")
    pairs = samples.select("x.secret", F.explode(F.zip_with(
        letters, F.slice(letters, 2, F.length("x.token")), lambda a, b: 128 * F.ascii(a) + F.ascii(b))).alias("pair"))
    counts = {True: [0] * 16384, False: [0] * 16384}
    for row in pairs.where("pair % 128 > 0").groupBy("secret", "pair").count().collect():  # at most 2 * 128 * 128
        counts[row["secret"]][row["pair"]] = row["count"]
    if not any(counts[True]):
        return [0.0] * 16384
    logs = {}
    for secret, own in counts.items():
        steps = {(a, b): 1.0 for a in _CLASSES for b in _CLASSES}  # from one kind of character to another
        for i, n in enumerate(own):
            if n:
                steps[_class(i // 128), _class(i % 128)] += n
        logs[secret] = []
        for i, n in enumerate(own):
            a, b = _class(i // 128), _class(i % 128)
            seen = steps[a, b] / sum(steps[a, x] for x in _CLASSES) / _CLASSES[b]
            likely = (1 - UNSEEN[secret]) * seen + UNSEEN[secret] / sum(_CLASSES.values())
            total = sum(own[i - i % 128:i - i % 128 + 128])
            logs[secret].append(math.log((n + SMOOTHING * likely) / (total + SMOOTHING)))
    return [round(a - b, 3) for a, b in zip(logs[True], logs[False])]


def find_secrets(docs: DataFrame, model: list[float], column: str = "secrets") -> DataFrame:
    """``docs`` with ``column``: spans (``start``, ``kind`` as a number of ``KINDS``, ``end``) in order.

    A random token that a pattern's span overlaps is not named twice.  A column
    of that name in ``docs`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    ratios = F.split(F.lit(",".join(map(str, model))), ",").cast("array<double>")

    def random(token: Column) -> Column:
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("last"))
        return F.aggregate(F.split(token, ""), start, lambda state, x: F.struct(
            (state["sum"] + F.when((state["last"] > 0) & (F.ascii(x) > 0), F.get(ratios, 128 * state["last"] + F.ascii(x)))
             .otherwise(0.0)).alias("sum"), F.ascii(x).alias("last")))["sum"] >= MIN_RATIO

    tokens = F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))
    unlike = F.when(F.exists(tokens, random), _matches(text, TOKEN, 3, random)).otherwise(_no_spans())
    both = F.struct(_by_pattern(text).alias("named"), unlike.alias("unlike"))
    return docs.withColumn(column, _once(both, lambda x: F.when(F.size(x["unlike"]) == 0, F.array_sort(x["named"])).otherwise(
        F.array_sort(F.concat(x["named"], _apart(x["unlike"], x["named"]))))))


def redact_secrets(docs: DataFrame, model: list[float], mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other texts and columns stay as they are."""
    def cut(text: Column, begin: Column):
        def run(state: Column, x: Column) -> Column:
            between = F.substring(text, (state["at"] - begin + 1).cast("int"), (x["start"] - state["at"]).cast("int"))
            return F.struct(F.greatest(state["at"], x["end"]).alias("at"), F.when(
                x["start"] >= state["at"], F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"]).alias("out"))
        return run

    def block(state: Column, i: Column) -> Column:  # only its own part of the text is searched for places
        own = F.slice(spans, i * BLOCK + 1, BLOCK)
        part = F.substring(F.col("text"), (state["at"] + 1).cast("int"), (F.element_at(own, -1)["start"] - state["at"]).cast("int"))
        return _once(part, lambda part: F.aggregate(
            own, F.struct(state["at"].alias("at"), F.lit("").alias("out")), cut(part, state["at"]),
            lambda x: F.struct(x["at"].alias("at"), F.concat(state["done"], F.array(x["out"])).alias("done"))))

    spans = F.col(_SPANS)
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("done"))
    clean = F.aggregate(
        F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / BLOCK).cast("int")), begin, block,
        lambda x: F.concat(F.array_join(x["done"], ""), F.substring(F.col("text"), (x["at"] + 1).cast("int"), F.length("text"))))
    return find_secrets(docs, model, _SPANS).withColumn(
        "text", F.when(F.size(spans) > 0, clean).otherwise(F.col("text"))).select(*docs.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets each pattern finds, a digest of their places, and all spans found."""
    docs = frames.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kinds = F.array(*map(F.lit, KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", kinds[x["kind"]], x["start"].cast("string"), x["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return find_secrets(docs, randomness_model(docs)).select(
        "doc_id", count(0), count(1), count(2), F.sha2(written(F.filter("secrets", lambda x: x["kind"] < 3)), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"))
