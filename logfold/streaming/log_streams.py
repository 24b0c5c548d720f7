"""Streaming versions of the station, web-log and address-range jobs.

Files keep landing; each job keeps its running aggregate in the query's
checkpointed state and writes replay-safe per-batch outputs, so a restart
from the checkpoint neither loses nor repeats a line.  The functions taking
``(spark, tables_dir)`` replay a landed table as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.netaddr import ipv4_number
from logfold.plans.geoip import (REQUESTS_BY_PROVINCE_SQL, access_addresses, lookup,
                                 parse_rules)
from logfold.plans.stations import DWELL_BY_PHONE_STATION_SQL, classify_events, event_rejects, timed_events
from logfold.plans.visits import TIMED_EVENTS_SQL_CTE
from logfold.functions.urls import url_host
from logfold.operators.rank import top_k_per_group
from logfold.plans.weblog import TOP_URLS_PER_HOST_SQL, request_urls
from logfold.session import scratch_path
from logfold.sources import batches
from logfold.sources.streams import table_stream
from logfold.sources.tables import read_table
from logfold.streaming import runner


def running_dwell(lines: DataFrame, enter_flag: str = "1") -> DataFrame:
    """Running signed dwell per (phone, station) of a stream of event lines."""
    ev = classify_events(lines).where(F.col("reason").isNull())
    time = F.col("time_text").try_cast("bigint")
    signed = F.when(F.col("flag") == enter_flag, -time).otherwise(time)
    return ev.groupBy("phone", "lac").agg(F.sum(signed).alias("dwell"))


def event_line_rejects(lines: DataFrame) -> DataFrame:
    """Rejected event lines of a stream, for a quarantine sink."""
    return (classify_events(lines).where(F.col("reason").isNotNull())
            .select("src_file", "line_no", "value", "reason"))


def run_station_dwell(lines: DataFrame, checkpoint: str, output_path: str, rejects_path: str,
                      available_now: bool = True) -> None:
    """Keep dwell totals (update mode) and quarantine rejects, both checkpointed."""
    rejects = runner.start(event_line_rejects(lines), f"{checkpoint}/rejects", "append",
                           sink_path=rejects_path, available_now=available_now)
    dwell = runner.start(running_dwell(lines), f"{checkpoint}/dwell", "update",
                         process=runner.batch_writer(output_path, ["phone", "lac"]), available_now=available_now)
    runner.run_until_done(rejects, dwell)


def station_dwell_result(spark: SparkSession, output_path: str) -> DataFrame:
    """Current dwell per (phone, station) from the per-batch updates."""
    return runner.latest_per_key(spark, output_path, ["phone", "lac"],
                                 "phone string, lac string, dwell bigint")


def stream_station_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay ``cell_log`` as a stream of running dwell totals."""
    out = scratch_path(spark, "stream-dwell-out")
    run_station_dwell(table_stream(spark, tables_dir, "cell_log"),
                      scratch_path(spark, "stream-dwell-ckpt"), out,
                      scratch_path(spark, "stream-dwell-rejects"))
    return station_dwell_result(spark, out)


def last_stations(lines: DataFrame) -> DataFrame:
    """Latest event of every phone of a stream of event lines, however late it lands.

    In the same second an enter counts more than a leave, then the least
    station.  The state holds one event a phone.
    """
    latest = F.min(F.struct((-F.col("at")).alias("before"), (~F.col("enter")).alias("left"), "lac"))
    return timed_events(lines).groupBy("phone").agg(latest.alias("last")).select(
        "phone", "last.lac", F.timestamp_seconds(-F.col("last.before")).alias("seen_at"), (~F.col("last.left")).alias("present"))


def run_last_stations(lines: DataFrame, checkpoint: str, output_path: str, rejects_path: str,
                      available_now: bool = True) -> None:
    """Keep every phone's last station and quarantine rejected lines, both checkpointed."""
    rejects = runner.start(event_rejects(lines, real_times=True), f"{checkpoint}/rejects", "append",
                           sink_path=rejects_path, available_now=available_now)
    last = runner.start(last_stations(lines), f"{checkpoint}/last", "update",
                        process=runner.batch_writer(output_path, ["phone"]), available_now=available_now)
    runner.run_until_done(rejects, last)


def last_station_result(spark: SparkSession, output_path: str) -> DataFrame:
    """Where every phone is now, as ``run_last_stations`` keeps it."""
    return runner.latest_per_key(spark, output_path, ["phone"],
                                 "phone string, lac string, seen_at timestamp, present boolean")


def stream_last_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay ``cell_log`` as a stream; every phone's last known station is the result."""
    out = scratch_path(spark, "last-station")
    run_last_stations(table_stream(spark, tables_dir, "cell_log"), scratch_path(spark, "last-station-ckpt"), out,
                      scratch_path(spark, "last-station-rejects"))
    return last_station_result(spark, out)


def rerank_hosts(updated_counts: DataFrame, previous_top: DataFrame | None, k: int = 2) -> DataFrame:
    """New top-``k`` rows of every host touched by ``updated_counts``.

    Running counts only grow, so a URL outside a host's previous top ``k``
    that did not change cannot enter it: the previous top rows of the
    touched hosts plus the updated URLs are the only candidates.  Updated
    counts are absolute, so applying the same batch twice gives the same
    rows.
    """
    updates = (updated_counts.withColumn("host", url_host("url"))
                             .where(F.col("host").isNotNull())
                             .select("host", "url", "count"))
    candidates = updates
    if previous_top is not None:
        touched = updates.select("host").distinct()
        kept = (previous_top.join(touched, "host", "left_semi")
                            .join(updates.select("url"), "url", "left_anti")
                            .select("host", "url", "count"))
        candidates = kept.unionByName(updates)
    ranked = top_k_per_group(candidates, ["host"], [F.col("count").desc(), F.col("url")], k)
    return ranked.select("host", "url", "count", F.col("rank").cast("int").alias("rank"))


def run_top_urls(lines: DataFrame, checkpoint: str, output_path: str, k: int = 2,
                 available_now: bool = True) -> None:
    """Running URL counts in state; each batch re-ranks only the hosts it touched.

    A batch's result has one row per touched host with its ``top`` URLs, so
    the newest row of each host makes up the current ranking.
    """
    counts = request_urls(lines).groupBy("url").agg(F.count(F.lit(1)).alias("count"))

    def rerank(batch: DataFrame, batch_id: int) -> DataFrame:
        before = batches.latest_per_key(batch.sparkSession, output_path, ["host"], batch_id)
        top = rerank_hosts(batch, None if before is None else before.select("host", F.inline("top")), k)
        return top.groupBy("host").agg(F.collect_list(F.struct("url", "count", "rank")).alias("top"))

    runner.run_until_done(runner.start(counts, checkpoint, "update", available_now=available_now,
                                       process=runner.batch_writer(output_path, ["host"], transform=rerank)))


def top_urls_result(spark: SparkSession, output_path: str) -> DataFrame:
    """Current top URLs of every host, as ``run_top_urls`` keeps them."""
    return runner.latest_per_key(spark, output_path, ["host"],
                                 "host string, top array<struct<url: string, count: bigint, rank: int>>"
                                 ).select("host", F.inline("top"))


def stream_top_urls_per_host(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Replay ``url_log`` as a stream; the ranking kept after the last batch is the result."""
    output = scratch_path(spark, "stream-urls")
    run_top_urls(table_stream(spark, tables_dir, "url_log"), scratch_path(spark, "stream-urls-ckpt"), output, k)
    return top_urls_result(spark, output)


def running_region_counts(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Requests per province of a stream of access lines, looked up in static rules."""
    points = access_addresses(lines).select(ipv4_number("address").alias("ip_number"))
    located = lookup(points, rules)
    return located.groupBy(F.col("province").alias("location")).agg(
        F.count(F.lit(1)).alias("counts"))


def run_requests_by_province(lines: DataFrame, rules: DataFrame, checkpoint: str,
                             output_path: str, available_now: bool = True) -> None:
    """Keep per-province totals, emitting every location each batch."""
    runner.run_until_done(runner.start(
        running_region_counts(lines, rules), checkpoint, "complete",
        process=runner.batch_writer(output_path), available_now=available_now))


def stream_requests_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay ``access_log`` as a stream of per-province totals."""
    out = scratch_path(spark, "stream-provinces-out")
    rules = parse_rules(read_table(spark, tables_dir, "ip_rules"))
    run_requests_by_province(table_stream(spark, tables_dir, "access_log"), rules,
                             scratch_path(spark, "stream-provinces-ckpt"), out)
    return runner.latest_batch(spark, out, "location string, counts bigint")



# -------------------------------------------- expected-result SQL (DuckDB)
# The streams' final results equal the batch jobs over the whole table.

RUNNING_DWELL_SQL = "SELECT phone, lac, dwell FROM (" + DWELL_BY_PHONE_STATION_SQL + ")"
STREAM_TOP_URLS_PER_HOST_SQL = TOP_URLS_PER_HOST_SQL
STREAM_REQUESTS_BY_PROVINCE_SQL = REQUESTS_BY_PROVINCE_SQL
LAST_STATION_SQL = TIMED_EVENTS_SQL_CTE + """
SELECT phone, lac, ts AS seen_at, enter AS present FROM e
QUALIFY row_number() OVER (PARTITION BY phone ORDER BY ts DESC, enter DESC, lac) = 1
"""
