"""Settle due matches from landed per-match result documents.

A request loop over due ids becomes a join of the due matches with the landed
documents: per match, the lowest-`seq` usable FINISHED document that yields a
result decides it. Stored results are never changed, so the refresh only
fills nulls and running it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolcast.functions import payloads as P
from poolcast.functions.outcomes import document_result
from poolcast.operators.ordering import max_before
from poolcast.plans.schedule import MATCH_COLUMNS
from poolcast.session import sized


def as_of_literal(as_of: str):
    return F.lit(as_of).cast("timestamp")


def whole_units_between(later: str, earlier: str, unit_micros: int):
    """(later - earlier) in whole units, rounded down, from exact microsecond counts."""
    diff = F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))
    return F.floor(diff / F.lit(unit_micros)).cast("bigint")


def landed_until(result_payloads: DataFrame, as_of: str) -> DataFrame:
    """Documents requested at or before `as_of`; applied before de-duplication so the
    filter reaches the Parquet scan (copies are identical, so the order does not matter)."""
    return result_payloads.where(F.col("fetched_at") <= as_of_literal(as_of))


def distinct_payloads(result_payloads: DataFrame) -> DataFrame:
    """Landed copies share `seq` and are identical; keep one of each."""
    return result_payloads.dropDuplicates(["seq"])


def parse_result_payloads(result_payloads: DataFrame) -> DataFrame:
    """Every distinct document with typed fields and a usable flag."""
    docs = distinct_payloads(result_payloads).withColumn("_v", P.parsed(F.col("body")))
    usable = P.is_usable(F.col("_v"))

    def fld(path: str, t: str):
        return F.when(usable, P.field(F.col("_v"), path, t))

    return docs.select(
        "seq", "api_match_id", "fetched_at",
        usable.alias("usable"),
        fld("$.status", "string").alias("status"),
        fld("$.score.duration", "string").alias("duration"),
        fld("$.score.winner", "string").alias("winner"),
        fld("$.score.fullTime.home", "int").alias("ft_home"),
        fld("$.score.fullTime.away", "int").alias("ft_away"),
    )


def quarantine_payloads(result_payloads: DataFrame) -> DataFrame:
    """Unusable documents with the reason: empty, unparsable or incomplete."""
    docs = distinct_payloads(result_payloads)
    reason = P.unusable_reason(F.col("body"), P.parsed(F.col("body")))
    return docs.select("seq", "api_match_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def document_results(parsed: DataFrame) -> DataFrame:
    """Parsed documents with the result each one yields (null if none)."""
    return parsed.withColumn("doc_result", document_result(
        F.col("usable"), F.col("status"), F.col("duration"), F.col("winner"), F.col("ft_home"), F.col("ft_away")))


def due_matches(matches: DataFrame, as_of: str) -> DataFrame:
    """Stored matches that kicked off at or before `as_of` and have no result."""
    return (matches.where((F.col("date") <= as_of_literal(as_of)) & F.col("result").isNull())
            .select("forms_match_id", "api_match_id", "date"))


def resolve_results(matches: DataFrame, parsed: DataFrame, as_of: str) -> DataFrame:
    """Per due match, the result of its lowest-seq resolving document up to `as_of`."""
    # Due matches are a subset of the stored fixtures, bounded by the fixture sheet.
    due = sized(due_matches(matches, as_of).select("forms_match_id", "api_match_id"))
    yielding = (document_results(parsed)
                .where((F.col("fetched_at") <= as_of_literal(as_of)) & F.col("doc_result").isNotNull())
                .join(due, "api_match_id", "inner"))
    return (yielding.groupBy("forms_match_id", "api_match_id")
            .agg(F.min_by(F.struct("seq", "doc_result"), F.col("seq")).alias("d"))
            .select("forms_match_id", "api_match_id", F.col("d.doc_result").alias("result"),
                    F.col("d.seq").alias("seq")))


def apply_results(matches: DataFrame, resolved: DataFrame) -> DataFrame:
    """Set `result` of the resolved matches; never inserts and never overwrites a result."""
    updates = sized(resolved.select("forms_match_id", F.col("result").alias("_new")))
    out = matches.join(updates, "forms_match_id", "left")
    return out.select(*[F.coalesce("result", "_new").alias("result") if c == "result" else F.col(c)
                        for c in MATCH_COLUMNS])


def refresh_results(matches: DataFrame, parsed: DataFrame, as_of: str) -> DataFrame:
    return apply_results(matches, resolve_results(matches, parsed, as_of))


DAY = 86_400_000_000  # microseconds


def run_from(instant: Column, first: str) -> Column:
    """Number of the first daily run at or after an instant; runs count from 0."""
    waited = F.unix_micros(instant) - F.unix_micros(as_of_literal(first))
    return F.greatest(F.ceil(waited / F.lit(DAY)), F.lit(0)).cast("int")


def resolved_by_run(matches: DataFrame, parsed: DataFrame, first: str, runs: int) -> DataFrame:
    """For every match that falls due in a series of daily refreshes: `due_from`, and the run that settles it.

    A match is settled in the first run by which it has kicked off and a
    document that yields a result has landed. Of those landed by then, the one
    with the lowest seq decides. `run` and `result` are null if no run does.
    """
    waiting = (matches.where(F.col("result").isNull() & F.col("date").isNotNull())
               .select("forms_match_id", "api_match_id", run_from(F.col("date"), first).alias("due_from"))
               .where(F.col("due_from") < runs))
    yielding = (document_results(parsed).where(F.col("doc_result").isNotNull())
                .select("api_match_id", "seq", "doc_result", run_from(F.col("fetched_at"), first).alias("landed"))
                .where(F.col("landed") < runs))
    earliest = yielding.groupBy("api_match_id").agg(F.min("landed").alias("first_landed"))
    settling = (waiting.join(earliest, "api_match_id", "left")
                .withColumn("run", F.when(F.col("first_landed").isNotNull(), F.greatest("due_from", "first_landed"))))
    document = F.when(F.col("landed") <= F.col("run"), F.struct("seq", "doc_result"))
    return (settling.join(yielding, "api_match_id", "left")
            .groupBy("forms_match_id", "due_from", "run").agg(F.min(document).alias("d"))
            .select("forms_match_id", "due_from", "run", F.col("d.doc_result").alias("result")))


def refresh_log(resolved: DataFrame, parsed: DataFrame, first: str, runs: int) -> DataFrame:
    """One row per daily run: matches due and settled, and documents landed and skipped since the run before."""
    spark = parsed.sparkSession
    spans = resolved.select("run", F.explode(F.sequence("due_from", F.coalesce("run", F.lit(runs - 1)))).alias("n"))
    done = spans.groupBy("n").agg(F.count("*").alias("due"), F.count_if(F.col("run") == F.col("n")).alias("settled"))
    landed = (parsed.groupBy(run_from(F.col("fetched_at"), first).alias("n"))
              .agg(F.count("*").alias("documents"), F.count_if(~F.col("usable")).alias("skipped")))
    as_of = F.timestamp_micros(F.unix_micros(as_of_literal(first)) + F.col("n") * F.lit(DAY))
    days = spark.range(runs).select(F.col("id").cast("int").alias("n"))
    return (days.join(done, "n", "left").join(landed, "n", "left")
            .select(as_of.alias("as_of"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("due", "settled", "documents", "skipped")]))


def overdue_matches(refreshed: DataFrame, result_payloads: DataFrame, as_of: str) -> DataFrame:
    """Due matches still unsettled after the refresh, with documents seen up to `as_of`."""
    due = due_matches(refreshed, as_of)
    seen = (distinct_payloads(landed_until(result_payloads, as_of))
            .groupBy("api_match_id").agg(F.countDistinct("seq").alias("documents")))
    return (due.join(seen, "api_match_id", "left")
            .select("forms_match_id", "api_match_id", "date",
                    F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents")))


def result_conflicts(refreshed: DataFrame, parsed: DataFrame) -> DataFrame:
    """Documents (any time) whose yielded result contradicts a stored non-null result."""
    stored = sized(refreshed.where(F.col("result").isNotNull())
                             .select("forms_match_id", "api_match_id", F.col("result").alias("stored_result")))
    return (document_results(parsed).where(F.col("doc_result").isNotNull())
            .join(stored, "api_match_id", "inner")
            .where(F.col("doc_result") != F.col("stored_result"))
            .select("seq", "forms_match_id", "stored_result", F.col("doc_result").alias("document_result")))


def settlement_lag(matches: DataFrame, resolved: DataFrame, result_payloads: DataFrame) -> DataFrame:
    """For each match the refresh settles, minutes from kick-off to the deciding request."""
    decided = distinct_payloads(result_payloads).select("seq", F.col("fetched_at").alias("decided_at"))
    lag = whole_units_between("decided_at", "date", 60_000_000)
    return (resolved.select("forms_match_id", "seq").join(decided, "seq", "inner")
            .join(matches.select("forms_match_id", "date"), "forms_match_id", "inner")
            .select("forms_match_id", "date", "decided_at", lag.alias("lag_minutes")))


def late_payloads(result_payloads: DataFrame) -> DataFrame:
    """Documents that landed after documents requested later (out of time order)."""
    docs = distinct_payloads(result_payloads).select("seq", "api_match_id", "fetched_at")
    with_max = max_before(docs, [F.col("seq")], "fetched_at", "newer_fetched_at")
    lag = whole_units_between("newer_fetched_at", "fetched_at", 1_000_000)
    return (with_max.where(F.col("fetched_at") < F.col("newer_fetched_at"))
            .select("seq", "api_match_id", "fetched_at", "newer_fetched_at", lag.alias("lag_seconds")))


# DuckDB check of `late_payloads`: the running maximum over earlier arrivals.
LATE_PAYLOADS_SQL = """
WITH docs AS (SELECT DISTINCT ON (seq) seq, api_match_id, fetched_at FROM result_payloads),
w AS (SELECT *, max(fetched_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 AS newer_fetched_at FROM docs)
SELECT seq, api_match_id, fetched_at, newer_fetched_at,
       CAST(floor(epoch(newer_fetched_at) - epoch(fetched_at)) AS BIGINT) AS lag_seconds
FROM w WHERE fetched_at < newer_fetched_at
"""

# DuckDB check of `parse_result_payloads`: object with a string status and an object score.
PARSE_RESULT_PAYLOADS_SQL = """
WITH docs AS (SELECT DISTINCT ON (seq) seq, api_match_id, fetched_at, body FROM result_payloads),
typed AS (SELECT *, CASE WHEN json_valid(body) THEN coalesce(json_type(body) = 'OBJECT'
                             AND json_type(body, '$.status') = 'VARCHAR'
                             AND json_type(body, '$.score') = 'OBJECT', false) ELSE false END AS usable FROM docs)
SELECT seq, api_match_id, fetched_at, usable,
       CASE WHEN usable THEN json_extract_string(body, '$.status') END AS status,
       CASE WHEN usable THEN json_extract_string(body, '$.score.duration') END AS duration,
       CASE WHEN usable THEN json_extract_string(body, '$.score.winner') END AS winner,
       CASE WHEN usable THEN TRY_CAST(json_extract_string(body, '$.score.fullTime.home') AS INTEGER) END AS ft_home,
       CASE WHEN usable THEN TRY_CAST(json_extract_string(body, '$.score.fullTime.away') AS INTEGER) END AS ft_away
FROM typed
"""

# DuckDB check of `quarantine_payloads`.
QUARANTINE_PAYLOADS_SQL = """
WITH docs AS (SELECT DISTINCT ON (seq) seq, api_match_id, body FROM result_payloads)
SELECT seq, api_match_id,
       CASE WHEN body IS NULL OR body = '' THEN 'empty' WHEN NOT json_valid(body) THEN 'unparsable'
            ELSE 'incomplete' END AS reason
FROM docs
WHERE NOT CASE WHEN json_valid(body) THEN coalesce(json_type(body) = 'OBJECT'
                   AND json_type(body, '$.status') = 'VARCHAR' AND json_type(body, '$.score') = 'OBJECT', false)
               ELSE false END
"""

# DuckDB check of `due_matches` at the report instant, after the stored-match statement.
DUE_MATCHES_SQL = """
SELECT forms_match_id, api_match_id, date FROM stored
WHERE date <= TIMESTAMPTZ '2030-07-13 00:00:00+00' AND result IS NULL
"""
