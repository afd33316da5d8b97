"""End-to-end load jobs. Each reads its sources once, builds tables with the pure builders
in ``star`` and ``serving``, and writes them; a job never overwrites a path it is reading.

* ``run_lake``      - catalog and log to a partitioned Parquet star; a rerun replaces it all
* ``run_warehouse`` - reset a namespace, stage both sources, append the five star tables
* ``run_refresh``   - restage, rebuild and replace the star, then fail on an empty table
* ``run_upsert``    - merge new files into existing dimensions, append one fact row per play
* ``run_serving``   - CSV events to an extract and three lookup tables keyed for their queries
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import quality, sinks
from cadence.operators.merge import new_keys_only, upsert_columns
from cadence.operators.relational import filter_known_users
from cadence.plans import serving, star
from cadence.schemas import (
    EVENT_JSON_PATHS, LISTEN_LOG, REFRESH_TABLES, SONG_RECORDS, STAGING_EVENTS, STAGING_SONGS, UPSERT_TABLES, WAREHOUSE_TABLES,
)
from cadence.sources import files
from cadence.sources.staging import stage_by_name, stage_by_paths

LAKE_SONGS_SCHEMA = "song_id string, title string, artist_id string, year bigint, duration double"
LAKE_ARTISTS_SCHEMA = "artist_id string, name string, location string, latitude double, longitude double"
LAKE_SONGPLAYS_SCHEMA = (
    "songplay_id bigint, start_time bigint, user_id string, song_id string, artist_id string, "
    "session_id bigint, location string, user_agent string, year int, month int"
)


# ---------------------------------------------------------------- lake


@dataclass
class LakeOutput:
    songs: str
    artists: str
    users: str
    time: str
    songplays: str


def run_lake(spark: SparkSession, records: DataFrame, log: DataFrame, out: str) -> LakeOutput:
    """Build the lake star under ``out``; a rerun replaces every table.

    songs are partitioned by (year, artist_id); time and songplays by (year, month).
    The fact is matched against the same distinct songs and artists rows that were
    written. They are recomputed from the catalog rather than read back, because the
    songs table is spread over one folder per (year, artist) and listing and opening
    those small files costs more than a second distinct over the catalog."""
    paths = LakeOutput(*(f"{out}/{t}" for t in ("songs", "artists", "users", "time", "songplays")))
    songs, artists = star.songs_distinct(records), star.artists_distinct(records)
    sinks.write_partitioned(songs, paths.songs, ["year", "artist_id"], spread="hash")
    sinks.write_parquet(artists, paths.artists)
    sinks.write_parquet(star.users_distinct(log), paths.users)
    sinks.write_partitioned(star.time_dim(log, "millis"), paths.time, ["year", "month"])
    sinks.write_partitioned(star.fact_lake(log, songs, artists), paths.songplays, ["year", "month"])
    return paths


def lake_job(
    spark: SparkSession, catalog_path: str, log_path: str, out: str, source_format: str = "parquet"
) -> LakeOutput:
    """The lake load as one entry point: read catalog and log from their locations with
    declared schemas, then build and write the star under ``out``.

    ``source_format='parquet'`` reads landed tables (``song_records``/``listen_log``
    layout); ``'json'`` reads raw ``song_data`` and ``log_data`` trees."""
    if source_format == "parquet":
        records = spark.read.schema(SONG_RECORDS).parquet(catalog_path)
        log = spark.read.schema(LISTEN_LOG).parquet(log_path)
    elif source_format == "json":
        records = files.scan_song_files(spark, catalog_path)
        log = files.scan_log_files(spark, log_path)
    else:
        raise ValueError("source_format must be 'parquet' or 'json'")
    return run_lake(spark, records, log, out)


def read_lake_songplays(spark: SparkSession, path: str) -> DataFrame:
    cols = [c.strip().split(" ")[0] for c in LAKE_SONGPLAYS_SCHEMA.split(",")]
    return spark.read.schema(LAKE_SONGPLAYS_SCHEMA).parquet(path).select(*cols)


# ---------------------------------------------------------------- warehouse


def reset_schema(spark: SparkSession, namespace: str, root: str, specs=WAREHOUSE_TABLES) -> None:
    """Drop the namespace's tables and create them empty under ``root``."""
    sinks.drop_tables(spark, namespace, [s.name for s in specs])
    sinks.create_tables(spark, namespace, specs, root)


def stage_sources(spark: SparkSession, namespace: str, records: DataFrame, log: DataFrame, replace: bool) -> None:
    """Load the catalog by field name and the log by ordered field paths into staging."""
    songs = stage_by_name(records, STAGING_SONGS)
    events = stage_by_paths(log, EVENT_JSON_PATHS, STAGING_EVENTS)
    if replace:
        sinks.replace_table(spark, f"{namespace}.staging_songs", songs)
        sinks.replace_table(spark, f"{namespace}.staging_events", events)
    else:
        sinks.insert_select(spark, f"{namespace}.staging_songs", songs)
        sinks.insert_select(spark, f"{namespace}.staging_events", events)


def run_warehouse(spark: SparkSession, records: DataFrame, log: DataFrame, namespace: str, root: str) -> DataFrame:
    """Reset the schema, stage both sources and append the five star tables; returns the fact.

    The fact matches plays to catalog records on title alone, so repeated records and
    shared titles multiply plays; users are distinct rows of identified listeners."""
    reset_schema(spark, namespace, root)
    stage_sources(spark, namespace, records, log, replace=False)
    t = f"{namespace}."
    sinks.insert_select(spark, t + "songplays", star.fact_warehouse(log, records))
    sinks.insert_select(spark, t + "users", star.users_warehouse(log))
    sinks.insert_select(spark, t + "songs", star.songs_distinct(records))
    sinks.insert_select(spark, t + "artists", star.artists_distinct(records))
    sinks.insert_select(spark, t + "time", star.time_dim(log, "seconds"))
    return spark.table(t + "songplays")


# ---------------------------------------------------------------- hourly refresh


REFRESH_NAMES = ("songplays", "users", "songs", "artists", "time")


def refresh_tables(fact: DataFrame, records: DataFrame, log: DataFrame) -> dict[str, DataFrame]:
    """The five star tables of the hourly refresh, built from a given fact."""
    return {
        "songplays": fact,
        "users": star.users_distinct(log),
        "songs": star.songs_distinct(records),
        "artists": star.artists_distinct(records),
        "time": star.time_dim_from_fact(fact),
    }


def run_refresh(
    spark: SparkSession, records: DataFrame, log: DataFrame, namespace: str, root: str,
    minimum: int = 1, time_mode: str = "replace", number: int | None = None,
) -> DataFrame:
    """Hourly full reload: restage, build all five star tables, check them, then replace them.

    Every table is written beside its live one and all five are checked before the first is
    repointed, so a failed run leaves the whole star as it was and stores no version.
    ``number`` names the version that the run stores (by default the next); the one before
    stays readable and older ones are removed. ``time_mode='append'`` keeps appending time
    rows on every run, as a scheduler that never clears them would."""
    if time_mode not in ("replace", "append"):
        raise ValueError("time_mode must be 'replace' or 'append'")
    sinks.create_tables(spark, namespace, REFRESH_TABLES, root)
    stage_sources(spark, namespace, records, log, replace=True)
    t = f"{namespace}."
    versions = {"songplays": sinks.write_version(spark, t + "songplays", star.fact_refresh(log, records))}
    built = refresh_tables(versions["songplays"].rows, records, log)
    for name in REFRESH_NAMES[1:]:
        versions[name] = sinks.write_version(spark, t + name, built[name])
    report = quality.check_min_rows({name: v.rows for name, v in versions.items()}, minimum)
    try:
        quality.gate(spark, report, "row counts before replacing")
    except quality.QualityError:
        for version in versions.values():
            sinks.discard(spark, version)
        raise
    for name, version in versions.items():
        if name == "time" and time_mode == "append":
            sinks.load_dimension(spark, t + name, version.rows, "append")
        else:
            sinks.repoint(spark, version, number)
    return spark.table(t + "songplays")


def version_report(spark: SparkSession, namespace: str) -> DataFrame:
    """The stored versions of the refresh star: their rows, counted in storage, and whether current."""
    rows = []
    for name in REFRESH_NAMES:
        table = f"{namespace}.{name}"
        stored = sinks.stored_versions(spark, table)
        for number, path in stored.items():
            version = spark.read.schema(spark.table(table).schema).parquet(path)
            rows.append(version.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(number).alias("version"), "row_count",
                F.lit(number == max(stored)).alias("is_current")))
    return reduce(DataFrame.unionByName, rows) if rows else spark.createDataFrame(
        [], "table_name string, version int, row_count bigint, is_current boolean")


# ---------------------------------------------------------------- row-wise upsert


def run_upsert(
    spark: SparkSession, records: DataFrame, log: DataFrame, namespace: str, root: str,
    existing_users: DataFrame | None = None,
) -> DataFrame:
    """Merge a batch of catalog and log files into the star; returns this load's fact rows.

    Songs and artists: the first record of each file, first file per id; ids already
    present are left alone. Users: new listeners inserted with their first play's
    profile, every listener's level set from its last play. Time: new keys inserted.
    Fact: one row per play, ids continuing after the largest existing id."""
    sinks.create_tables(spark, namespace, UPSERT_TABLES, root)
    t = f"{namespace}."
    users_table = spark.table(t + "users")
    if existing_users is not None and users_table.isEmpty():
        sinks.replace_table(spark, t + "users", existing_users.select(*users_table.columns))

    # Songs, artists and time only ever gain keys: append the new ones, rewrite nothing.
    sinks.insert_select(spark, t + "songs", new_keys_only(
        spark.table(t + "songs"),
        star.first_records(records).select("song_id", "title", "artist_id", "year", "duration", "song_file"),
        ["song_id"], ["song_file"],
    ))
    artists_batch = star.first_records(records).select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"), "song_file",
    )
    artists_batch = artists_batch.withColumns({
        c: F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c)) for c in ("latitude", "longitude")
    })
    sinks.insert_select(
        spark, t + "artists", new_keys_only(spark.table(t + "artists"), artists_batch, ["artist_id"], ["song_file"])
    )
    sinks.insert_select(
        spark, t + "time", new_keys_only(spark.table(t + "time"), star.time_dim(log, "nanos"), ["start_time"], [])
    )
    songs, artists = spark.table(t + "songs"), spark.table(t + "artists")

    plays = filter_known_users(log, "bigint").select(
        "user_id", *star.PLAY_ORDER, F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
    )
    users = upsert_columns(spark.table(t + "users"), plays, ["user_id"], ["level"], list(star.PLAY_ORDER))
    sinks.replace_table(spark, t + "users", users)

    start = spark.table(t + "songplays").agg(F.coalesce(F.max("songplay_id"), F.lit(0))).first()[0] + 1
    fact = star.fact_upsert(log, songs, artists.select("artist_id", "name"), start)
    sinks.insert_select(spark, t + "songplays", fact)
    return spark.table(t + "songplays").where(F.col("songplay_id") >= F.lit(start))


# ---------------------------------------------------------------- serving


@dataclass
class ServingOutput:
    extract_path: str
    extract_rows: int
    tables: dict[str, str]


SERVING_BUILDERS = {
    "play_information": serving.play_information, "user_plays": serving.user_plays, "songs_played": serving.songs_played,
}


def run_serving(
    spark: SparkSession, csv_rows: DataFrame, namespace: str, root: str, buckets: int | None = None
) -> ServingOutput:
    """Consolidate CSV event rows into the extract (written as quoted CSV, with its number of
    rows beside it in ``event_datafile_rows``) and load the three lookup tables, each bucketed
    on its partition key and sorted for its lookup."""
    sinks.create_namespace(spark, namespace, f"{root}/_namespace")
    extract = serving.event_extract(csv_rows, keep_position=True)
    extract_path = f"{root}/event_datafile"
    sinks.write_csv_quoted(extract.orderBy(*serving.POSITION).select(*serving.EXTRACT_FIELDS), extract_path)
    serving.extract_row_count(extract).write.mode("overwrite").json(f"{root}/event_datafile_rows")
    rows = spark.read.schema("row_count long").json(f"{root}/event_datafile_rows").first()["row_count"]
    tables = {}
    for name, build in SERVING_BUILDERS.items():
        lookup = serving.LOOKUPS[name]
        sinks.write_keyed(build(extract), f"{namespace}.{name}", f"{root}/{name}", lookup.partition_key, lookup.clustering, buckets)
        tables[name] = f"{namespace}.{name}"
    return ServingOutput(extract_path, rows, tables)


def run_serving_files(
    spark: SparkSession, csv_root: str, namespace: str, root: str, buckets: int | None = None
) -> ServingOutput:
    """``run_serving`` straight from a tree of raw CSV event files.

    The files are parsed once: their rows with an artist are landed as Parquet under ``root``
    with their place in the files, and everything else is built from those."""
    landed = f"{root}/event_rows"
    serving.event_extract(files.scan_csv_tree(spark, csv_root), keep_position=True).write.mode("overwrite").parquet(landed)
    return run_serving(spark, spark.read.parquet(landed), namespace, root, buckets)
