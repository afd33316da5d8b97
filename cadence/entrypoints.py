"""Runnable jobs and reports over the landed tables under a root folder.

Each function takes a ``SparkSession`` and the folder holding the landed Parquet tables
(``song_records``, ``listen_log``, ``event_csv_rows``, ``known_users``) and returns a
DataFrame. Jobs that write tables write them under a fresh folder inside the session's
shared folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.columns import truncate_utf8
from cadence.operators import quality, sinks
from cadence.operators.merge import insert_ignore, upsert_columns
from cadence.operators.relational import average_plays_per_user as _average
from cadence.operators.relational import filter_known_users, filter_plays
from cadence.plans import audits, erasure, history, jobs, related, reports, serving, star, suggestions
from cadence.schemas import (
    EVENT_JSON_PATHS, EXTRACT_FIELDS, STAGING_EVENTS, STAGING_SONGS, TEXT_WIDTH, WAREHOUSE_TABLES,
)
from cadence.session import configure, new_run_dir
from cadence.sources import tables
from cadence.sources.staging import stage_by_name, stage_by_paths, stage_reload


def _namespace(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:8]}"


# ---------------------------------------------------------------- filters


def plays_only(spark: SparkSession, root: str) -> DataFrame:
    """Song plays of the event log, all columns, repeated lines kept."""
    return filter_plays(tables.listen_log(spark, root))


def known_user_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays by identified listeners, with the trimmed integer user id."""
    return reports.known_user_plays(tables.listen_log(spark, root))


def first_record_per_file(spark: SparkSession, root: str) -> DataFrame:
    """The first record of every catalog file."""
    return audits.first_record_per_file(tables.song_records(spark, root))


# ---------------------------------------------------------------- dimensions


def songs_dim_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension as distinct catalog rows (lake, warehouse and refresh loads);
    a revised song appears once per version."""
    return star.songs_distinct(tables.song_records(spark, root))


def songs_dim_first(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension with one row per song id: the first file's first record wins,
    as insert-or-ignore loading keeps it."""
    return star.songs_first(tables.song_records(spark, root))


def artists_dim_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension as distinct catalog rows: an artist with two location spellings appears twice."""
    return star.artists_distinct(tables.song_records(spark, root))


def artists_dim_first(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension with one row per artist id from its first catalog file; missing coordinates are NULL."""
    return star.artists_first(tables.song_records(spark, root))


def users_dim_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension as distinct profile rows of plays, id as given: a level change gives a second row."""
    return star.users_distinct(tables.listen_log(spark, root))


def users_dim_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension of the warehouse: distinct profile rows of identified listeners, id as a trimmed integer."""
    return star.users_warehouse(tables.listen_log(spark, root))


def users_dim_current(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension with one row per listener: first-seen profile, latest subscription level, in load order."""
    return star.users_current(tables.listen_log(spark, root))


def time_dim_millis(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension of the lake: one row per distinct play instant (epoch ms), weekday Sunday = 1."""
    return star.time_dim(tables.listen_log(spark, root), "millis")


def time_dim_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension of the warehouse: one row per distinct whole-second play time, weekday Sunday = 0."""
    return star.time_dim(tables.listen_log(spark, root), "seconds")


def time_dim_nanos(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension of the row-wise load: epoch-nanosecond key, weekday Monday = 0."""
    return star.time_dim(tables.listen_log(spark, root), "nanos")


def time_dim_from_fact(spark: SparkSession, root: str) -> DataFrame:
    """Time rows of the hourly refresh: one per row of its fact."""
    log, records = tables.listen_log(spark, root), tables.song_records(spark, root)
    return star.time_dim_from_fact(star.fact_refresh(log, records))


# ---------------------------------------------------------------- merges into known users


def known_users_insert_new(spark: SparkSession, root: str) -> DataFrame:
    """Insert-or-ignore listeners seen in plays into the users table, in place of the old one."""
    log, known = tables.listen_log(spark, root), tables.known_users(spark, root)
    batch = filter_known_users(log, "bigint").select(
        "user_id", *star.PLAY_ORDER, F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
    )
    return _merged_in_place(
        spark, known, lambda users: insert_ignore(users, batch, ["user_id"], list(star.PLAY_ORDER))
    )


def known_users_level_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the users table: latest level for everyone, new listeners inserted."""
    log, known = tables.listen_log(spark, root), tables.known_users(spark, root)
    batch = filter_known_users(log, "bigint").select(
        "user_id", *star.PLAY_ORDER, F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
    )
    return _merged_in_place(
        spark, known, lambda users: upsert_columns(users, batch, ["user_id"], ["level"], list(star.PLAY_ORDER))
    )


def _merged_in_place(spark: SparkSession, known: DataFrame, merge) -> DataFrame:
    """Store the known users as a catalog table, merge into it and return the table by name."""
    out, namespace = new_run_dir(spark, "users"), _namespace("users")
    table = f"{namespace}.users"
    sinks.create_namespace(spark, namespace, f"{out}/_namespace")
    known.write.option("path", f"{out}/users").saveAsTable(table)
    sinks.replace_table(spark, table, merge(spark.table(table)))
    return spark.table(table)


# ---------------------------------------------------------------- facts and whole loads


def lake_star_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake star (Parquet, partitioned) and return its song-play fact."""
    configure(spark)
    out = new_run_dir(spark, "lake")
    base = root.rstrip("/")
    paths = jobs.lake_job(spark, f"{base}/song_records.parquet", f"{base}/listen_log.parquet", out)
    return jobs.read_lake_songplays(spark, paths.songplays)


def warehouse_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Reset the warehouse schema, stage, load the star and return its fact."""
    configure(spark)
    out = new_run_dir(spark, "warehouse")
    return jobs.run_warehouse(
        spark, tables.song_records(spark, root), tables.listen_log(spark, root), _namespace("warehouse"), out
    )


def hourly_refresh_load(spark: SparkSession, root: str) -> DataFrame:
    """Restage, rebuild and replace the refresh star, gate on row counts, return the fact."""
    configure(spark)
    out = new_run_dir(spark, "refresh")
    return jobs.run_refresh(
        spark, tables.song_records(spark, root), tables.listen_log(spark, root), _namespace("refresh"), out
    )


def upsert_star_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge catalog and log into existing dimensions and append one fact row per play."""
    configure(spark)
    out = new_run_dir(spark, "upsert")
    return jobs.run_upsert(
        spark, tables.song_records(spark, root), tables.listen_log(spark, root), _namespace("upsert"), out,
        existing_users=tables.known_users(spark, root),
    )


def star_schema_create(spark: SparkSession, root: str) -> DataFrame:
    """Reset the warehouse namespace (drop, then create the seven empty typed tables), stage
    both sources into it, and describe every table: columns and current row count."""
    configure(spark)
    out = new_run_dir(spark, "schema")
    namespace = _namespace("warehouse")
    jobs.reset_schema(spark, namespace, out)
    jobs.stage_sources(spark, namespace, tables.song_records(spark, root), tables.listen_log(spark, root), False)
    described = None
    for spec in WAREHOUSE_TABLES:
        row = spark.table(f"{namespace}.{spec.name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(namespace).alias("namespace"), F.lit(spec.name).alias("table_name"),
            F.lit(spec.ddl).alias("columns"), "row_count",
        )
        described = row if described is None else described.unionByName(row)
    return described


def match_rate_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Plays, matched plays and fact rows under each of the four song-matching rules."""
    return reports.match_rate_by_rule(tables.listen_log(spark, root), tables.song_records(spark, root))


def catalog_coverage_by_artist(spark: SparkSession, root: str) -> DataFrame:
    """Share of each artist's plays that the catalog covers under each matching rule."""
    return reports.catalog_coverage_by_artist(tables.listen_log(spark, root), tables.song_records(spark, root))


def star_play_report(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners by month, artist and song, with subtotals."""
    return reports.star_play_report(tables.listen_log(spark, root), tables.song_records(spark, root))


def plays_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Plays per listener of the row-wise fact (one fact row per play)."""
    return reports.plays_per_user_from_plays(tables.listen_log(spark, root))


def average_plays_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Average plays per listener of the row-wise fact, to two places."""
    per_user = plays_per_user(spark, root)
    return per_user.agg(F.round(F.avg("plays"), 2).cast("double").alias("average_song_plays"))


def average_plays_per_user_from_fact(spark: SparkSession, root: str) -> DataFrame:
    """The same average computed over the full row-wise fact, matched songs and all."""
    log, records = tables.listen_log(spark, root), tables.song_records(spark, root)
    fact = star.fact_upsert(log, star.songs_first(records), star.artists_first(records))
    return _average(fact)


# ---------------------------------------------------------------- staging


def catalog_staging_load(spark: SparkSession, root: str) -> DataFrame:
    """Empty and reload the catalog staging table by field name; return its rows."""
    configure(spark)
    staged = stage_by_name(tables.song_records(spark, root), STAGING_SONGS)
    return stage_reload(staged, new_run_dir(spark, "staging_songs"))


def event_staging_load(spark: SparkSession, root: str) -> DataFrame:
    """Empty and reload the event staging table through ordered field paths; return its rows."""
    configure(spark)
    staged = stage_by_paths(tables.listen_log(spark, root), EVENT_JSON_PATHS, STAGING_EVENTS)
    return stage_reload(staged, new_run_dir(spark, "staging_events"))


def truncate_to_width(spark: SparkSession, root: str) -> DataFrame:
    """Catalog titles, artist names and locations cut to the declared byte width."""
    records = tables.song_records(spark, root)
    return records.select(
        "song_file", "record_no",
        *[truncate_utf8(c, TEXT_WIDTH).alias(c) for c in ("title", "artist_name", "artist_location")],
    )


def parquet_readback(spark: SparkSession, root: str) -> DataFrame:
    """The lake songs table written partitioned by (year, artist_id) and read back typed."""
    configure(spark)
    path = new_run_dir(spark, "songs_readback")
    sinks.write_partitioned(
        star.songs_distinct(tables.song_records(spark, root)), path, ["year", "artist_id"], spread="hash"
    )
    return spark.read.schema(jobs.LAKE_SONGS_SCHEMA).parquet(path).select(
        "song_id", "title", "artist_id", "year", "duration"
    )


# ---------------------------------------------------------------- quality


def _refresh_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    log, records = tables.listen_log(spark, root), tables.song_records(spark, root)
    return jobs.refresh_tables(star.fact_refresh(log, records), records, log)


def quality_min_rows(spark: SparkSession, root: str, minimum: int = 1) -> DataFrame:
    """Row counts of the refresh star tables; raises when any is below ``minimum``."""
    report = quality.check_min_rows(_refresh_star(spark, root), minimum)
    return quality.gate(spark, report, "row-count gate")


# Declared NOT NULL columns of the warehouse star tables.
WAREHOUSE_NOT_NULL = {
    "songplays": ("start_time", "user_id", "song_id", "artist_id"),
    "users": ("user_id",),
    "songs": ("song_id", "artist_id"),
    "artists": ("artist_id",),
    "time": ("start_time",),
}


def quality_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the declared NOT NULL columns of the warehouse star tables."""
    log, records = tables.listen_log(spark, root), tables.song_records(spark, root)
    built = {
        "songplays": star.fact_warehouse(log, records),
        "users": star.users_warehouse(log),
        "songs": star.songs_distinct(records),
        "artists": star.artists_distinct(records),
        "time": star.time_dim(log, "seconds"),
    }
    out = None
    for name, cols in WAREHOUSE_NOT_NULL.items():
        r = quality.check_not_null(built[name], name, cols)
        out = r if out is None else out.unionByName(r)
    return out


def quality_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Repeated declared key values in the refresh fact, users and songs tables."""
    built = _refresh_star(spark, root)
    keys = {"songplays": "songplay_id", "users": "user_id", "songs": "song_id"}
    out = None
    for name, key in keys.items():
        r = quality.check_unique_key(built[name], name, [key])
        out = r if out is None else out.unionByName(r)
    return out


def quality_widths(spark: SparkSession, root: str) -> DataFrame:
    """Text values too wide for a 256-byte column, per text column of catalog and log."""
    return quality.check_widths(tables.song_records(spark, root), "song_records", TEXT_WIDTH).unionByName(
        quality.check_widths(tables.listen_log(spark, root), "listen_log", TEXT_WIDTH)
    )


# ---------------------------------------------------------------- audits


def catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Catalog ids whose records disagree: songs with several versions, artists with several locations."""
    return audits.catalog_conflicts(tables.song_records(spark, root))


def late_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: its date, arrival time, rows, rows from earlier days and time span."""
    return audits.late_file_report(tables.listen_log(spark, root))


def duplicate_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: lines, distinct lines and exact repeats, to size de-duplication."""
    return audits.duplicate_log_lines(tables.listen_log(spark, root))


def source_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every input file of catalog, log and CSV with the rows read from it, to audit a load."""
    return audits.source_file_manifest(
        tables.song_records(spark, root), tables.listen_log(spark, root), tables.event_csv_rows(spark, root)
    )


# ---------------------------------------------------------------- reports


def top_songs_by_plays(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played (song, artist) pairs as the log names them, repeated lines counted once."""
    return reports.top_songs(tables.listen_log(spark, root), 10)


def daily_active_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct identified listeners per UTC day."""
    return reports.daily_active_listeners(tables.listen_log(spark, root))


def plays_by_hour_and_level(spark: SparkSession, root: str) -> DataFrame:
    """Plays per UTC hour of day and subscription level."""
    return reports.plays_by_hour_and_level(tables.listen_log(spark, root))


def level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every play at which a listener's subscription level differs from their previous play."""
    return reports.level_changes(tables.listen_log(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per session: listener, events, plays, distinct songs and time span."""
    return reports.session_summary(tables.listen_log(spark, root))


def unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    """(song, artist) pairs the catalog lacks or names differently, with plays and listeners, to guide catalog fixes."""
    return reports.unmatched_plays(tables.listen_log(spark, root), tables.song_records(spark, root))


def artist_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct identified listeners per artist name as played."""
    return reports.artist_play_counts(tables.listen_log(spark, root))


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first twenty plays in time order, for a quick look at a load."""
    return reports.table_preview(tables.listen_log(spark, root), 20)


def approx_listeners_per_song(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per (song, artist) from mergeable sketches."""
    return reports.approx_listeners_per_song(tables.listen_log(spark, root))


def approx_session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of plays per session, per level."""
    return reports.approx_session_length_quantiles(tables.listen_log(spark, root))


def approx_top_songs(spark: SparkSession, root: str) -> DataFrame:
    """Every (song, artist) holding at least half a percent of all plays, with its play count."""
    return reports.approx_top_songs(tables.listen_log(spark, root))


# ---------------------------------------------------------------- serving


def _extract(spark: SparkSession, root: str) -> DataFrame:
    return serving.event_extract(tables.event_csv_rows(spark, root), keep_position=True)


def serving_tables_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the extract and the three keyed lookup tables; return the extract rows."""
    configure(spark)
    out = new_run_dir(spark, "serving")
    rows = tables.event_csv_rows(spark, root)
    jobs.run_serving(spark, rows, _namespace("serving"), out)
    return serving.event_extract(rows)


def extract_csv_write(spark: SparkSession, root: str) -> DataFrame:
    """The extract written as quoted CSV and read back as text."""
    configure(spark)
    path = new_run_dir(spark, "extract_csv")
    extract = _extract(spark, root)
    sinks.write_csv_quoted(extract.select(*EXTRACT_FIELDS), path)
    return sinks.read_csv_quoted(spark, path, EXTRACT_FIELDS)


def extract_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of the consolidated CSV extract (no header line counted)."""
    return serving.extract_row_count(_extract(spark, root))


def extract_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows a lookup table had to skip, per table, with the first field that failed."""
    return serving.extract_rejects(_extract(spark, root))


def _keyed(spark: SparkSession, root: str, name: str) -> str:
    """Build one lookup table and store it for its key; returns its name in the catalog."""
    configure(spark)
    build, lookup = jobs.SERVING_BUILDERS[name], serving.LOOKUPS[name]
    path = new_run_dir(spark, name)
    table = f"{_namespace('serving')}.{name}"
    sinks.create_namespace(spark, table.split(".")[0], f"{path}/_namespace")
    sinks.write_keyed(build(_extract(spark, root)), table, f"{path}/{name}", lookup.partition_key, lookup.clustering)
    return table


def play_information(spark: SparkSession, root: str) -> DataFrame:
    """(session, item) lookup table, stored bucketed on its key."""
    return sinks.read_keyed(spark, _keyed(spark, root, "play_information"))


def user_plays(spark: SparkSession, root: str) -> DataFrame:
    """(user, session) lookup table, stored bucketed on its key and sorted by item."""
    return sinks.read_keyed(spark, _keyed(spark, root, "user_plays"))


def songs_played(spark: SparkSession, root: str) -> DataFrame:
    """song lookup table, stored bucketed on the song and sorted by user id."""
    return sinks.read_keyed(spark, _keyed(spark, root, "songs_played"))


def _looked_up(spark: SparkSession, root: str, name: str, pick, lookup) -> DataFrame:
    """Store a lookup table, pick a key from it, and read that key's one bucket by value."""
    table = _keyed(spark, root, name)
    params = pick(sinks.read_keyed(spark, table))
    key = params.first()
    if key is None:
        return lookup(sinks.read_keyed(spark, table).limit(0), params)
    return lookup(sinks.read_keyed(spark, table, **key.asDict()), spark.createDataFrame([key], params.schema))


def lookup_session_item(spark: SparkSession, root: str) -> DataFrame:
    """Point lookup in play_information for the busiest session's first item."""
    return _looked_up(spark, root, "play_information", serving.busiest_session_item, serving.lookup_session_item)


def lookup_user_session(spark: SparkSession, root: str) -> DataFrame:
    """Plays of the busiest (user, session) pair in user_plays, in item order."""
    return _looked_up(spark, root, "user_plays", lambda t: serving.busiest(t, ["user_id", "session_id"]),
                      serving.lookup_user_session)


def lookup_song_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Listeners of the song with the most listeners in songs_played, by user id."""
    return _looked_up(spark, root, "songs_played", lambda t: serving.busiest(t, ["song"]), serving.lookup_song_listeners)


def session_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Idle time between each listener's sessions."""
    return reports.session_gaps(tables.listen_log(spark, root))


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly listeners and the share who return the following week."""
    return reports.listener_retention(tables.listen_log(spark, root))


def related_songs(spark: SparkSession, root: str) -> DataFrame:
    """The ten songs most often played in the same sessions as each song."""
    return related.related_songs(tables.listen_log(spark, root))


def listener_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten songs that each listener has not played yet."""
    return related.listener_recommendations(tables.listen_log(spark, root))


def catalog_name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The catalog songs named most like each song that the catalog lacks under its played name."""
    return suggestions.catalog_name_suggestions(tables.listen_log(spark, root), tables.song_records(spark, root))


def listener_erasure(spark: SparkSession, root: str, ids: tuple[int, ...] = (15,)) -> DataFrame:
    """Store the tables that name listeners, erase the listeners ``ids`` from all of them, and
    report how many rows went and how many stay."""
    configure(spark)
    out, namespace = new_run_dir(spark, "erasure"), _namespace("erasure")
    log, records = tables.listen_log(spark, root), tables.song_records(spark, root)
    sinks.write_parquet(star.users_distinct(log), f"{out}/users")
    fact = star.fact_lake(log, star.songs_distinct(records), star.artists_distinct(records))
    sinks.write_partitioned(fact, f"{out}/songplays", ["year", "month"])
    served = jobs.run_serving(spark, tables.event_csv_rows(spark, root), namespace, out)
    stored = [
        erasure.parquet_folder(spark, "songplays", f"{out}/songplays", "user_id", ["year", "month"]),
        erasure.parquet_folder(spark, "users", f"{out}/users", "user_id"),
        erasure.quoted_csv(spark, "event_extract", served.extract_path, "userId", EXTRACT_FIELDS),
        *[erasure.keyed_table(spark, name, served.tables[name], "user_id", serving.LOOKUPS[name]) for name in ("user_plays", "songs_played")],
    ]
    return erasure.erase_listeners(spark, stored, ids)


def listener_history_star(spark: SparkSession, root: str) -> DataFrame:
    """Store the users dimension with every past profile, and the plays with the profile that
    held at each; return the plays."""
    configure(spark)
    out, log = new_run_dir(spark, "history"), tables.listen_log(spark, root)
    for name, build in {
        "moments": lambda: history.profile_moments(log),
        "users": lambda: history.listener_versions(spark.read.parquet(f"{out}/moments")),
        "songplays": lambda: history.plays_with_versions(log, spark.read.parquet(f"{out}/moments"), spark.read.parquet(f"{out}/users")),
    }.items():
        sinks.write_parquet(build(), f"{out}/{name}")
    return spark.read.parquet(f"{out}/songplays")
