"""Landing data audits: failed requests, gaps, schema drift and duplicate files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    nullif,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from playlog.functions.csv_text import parse_csv_header, csv_records
from playlog.functions.json_text import total_pages, track_count
from playlog.operators import tracks
from playlog.operators.columns import with_columns_no_pushdown
from playlog.operators.flatten import (
    explode_fields,
    flatten_deep_fields,
    flatten_outer_fields,
)
from playlog.operators.responses import is_successful
from playlog.operators.sizing import repartition_small_scan
from playlog.operators.skew import lookup_join
from playlog.schemas import PAGE_KEY, PLAY_PATHS
from playlog.sources.scratch import materialize


def response_health(responses: DataFrame) -> DataFrame:
    """Count each day's failed, unparseable, empty and non-empty responses, and requests that never succeeded."""
    n_tracks = col("n_tracks")
    metric_conditions = {
        "n_responses": lit(True),
        "n_failed": ~is_successful(),
        "n_unreadable": is_successful() & n_tracks.isNull(),
        "n_empty": n_tracks == 0,
        "n_with_tracks": n_tracks > 0,
    }
    parsed_track_count = when(is_successful(), track_count(col("body")))
    return (
        with_columns_no_pushdown(
            repartition_small_scan(responses, "response_id"),
            n_tracks=parsed_track_count,
        )
        .groupBy(*PAGE_KEY)
        .agg(
            *(
                count_if(condition).alias(metric)
                for metric, condition in metric_conditions.items()
            )
        )
        .groupBy("window_day")
        .agg(
            *(F.sum(metric).alias(metric) for metric in metric_conditions),
            count("*").alias("n_requests"),
            count_if(col("n_failed") == col("n_responses")).alias("n_unanswered"),
        )
    )


def _is_blank(field: Column) -> Column:
    return coalesce(field["n_items"], octet_length(field["text"]), lit(0)) == 0


def _mask_field_value(field: Column) -> Column:
    """Reduce a fully flattened field's value to a non-blank flag, so tracks of the same shape group together."""
    masked = field.withField("text", lit("")).withField(
        "n_items", (~_is_blank(field)).cast("int")
    )
    return when(field["too_deep"], field).otherwise(masked)


def track_field_census(responses: DataFrame) -> DataFrame:
    """Count the tracks in which each JSON field is present, blank or absent, per day."""
    pages = repartition_small_scan(responses.filter(is_successful()), "response_id")
    track_fields = flatten_outer_fields(
        tracks.explode_tracks(tracks.split_pages(pages)).select("window_day", "raw")
    )
    by_shape = track_fields.groupBy(
        "window_day", transform("fields", _mask_field_value).alias("fields")
    )
    flattened = flatten_deep_fields(by_shape.agg(count("*").alias("n_tracks")))
    n_blank = F.sum(when(_is_blank(col("field")), col("n_tracks")).otherwise(0))
    field_counts = (
        explode_fields(flattened)
        .groupBy("window_day", col("field.path").alias("field_path"))
        .agg(F.sum("n_tracks").alias("n_present"), n_blank.alias("n_blank"))
    )
    n_absent = (col("n_tracks") - col("n_present")).alias("n_absent")
    # The totals are small enough to broadcast: one row per calendar day.
    daily_totals = broadcast(
        flattened.groupBy("window_day").agg(F.sum("n_tracks").alias("n_tracks"))
    )
    return field_counts.join(daily_totals, "window_day").select(
        *field_counts.columns, n_absent
    )


def landing_status(expected_days: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the ``response_ids`` in page order and a ``has_gap`` flag for each expected listener-day.

    Pages are unique in the archive. A day is complete if all pages declared by its first page are parseable.
    """
    day_keys = ["user_name", "window_day"]
    page = col("page")
    with_page_count = with_columns_no_pushdown(
        repartition_small_scan(archive, "response_id"), n_pages=total_pages(col("body"))
    )
    landed_days = with_page_count.groupBy(*day_keys).agg(
        sort_array(collect_list(struct("page", "response_id"))).alias("pages"),
        F.max(when(page == 1, col("n_pages"))).alias("n_needed"),
        collect_list(when(col("n_pages").isNotNull(), page)).alias("good_pages"),
    )
    n_valid_pages = size(
        F.filter("good_pages", lambda page_no: page_no.between(1, col("n_needed")))
    )
    return expected_days.join(landed_days, day_keys, "left").select(
        *day_keys,
        coalesce("pages.response_id", array()).alias("response_ids"),
        coalesce(n_valid_pages < col("n_needed"), lit(True)).alias("has_gap"),
    )


def days_to_refetch(expected_days: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the expected listener-days with missing or incomplete landing data, and the pages to refetch."""
    day_keys = ["user_name", "window_day"]
    n_pages = when(is_successful(), total_pages(col("body")))
    with_page_count = with_columns_no_pushdown(
        repartition_small_scan(responses, "response_id"), n_pages=n_pages
    )
    successful_response = when(
        is_successful(), struct("fetched_at", "response_id", "n_pages")
    )
    pages = with_page_count.groupBy(*PAGE_KEY).agg(
        count("*").alias("n_attempts"), F.max(successful_response).alias("latest")
    )
    attempted_days = pages.groupBy(*day_keys).agg(
        F.sum("n_attempts").alias("n_attempts"),
        F.max(when(col("page") == 1, col("latest"))).alias("first_page"),
        collect_list(when(col("latest.n_pages").isNotNull(), col("page"))).alias(
            "good_pages"
        ),
    )
    missing_pages = array_except(sequence(lit(1), "first_page.n_pages"), "good_pages")
    reason = (
        when(col("n_attempts").isNull(), "never_fetched")
        .when(col("first_page").isNull(), "failed")
        .when(col("first_page.n_pages").isNull(), "unreadable")
        .otherwise("missing_pages")
    )
    return (
        expected_days.join(attempted_days, day_keys, "left")
        .select(
            *day_keys,
            reason.alias("reason"),
            coalesce(missing_pages, array(lit(1))).alias("pages_to_fetch"),
            coalesce("n_attempts", lit(0)).alias("n_attempts"),
        )
        .filter(size("pages_to_fetch") > 0)
    )


def flat_file_audit(flat_files: DataFrame) -> DataFrame:
    """Report each pending CSV file's record count, missing play columns and the file it duplicates, if any.

    The load appends every record in a batch, so a file delivered twice duplicates its plays.
    ``repeats_file_id`` is the listener's first file with the same name and content, or null for the original.
    """
    parsed_files = with_columns_no_pushdown(
        repartition_small_scan(flat_files, "file_id"),
        records=csv_records(col("csv_text")),
    )
    header = coalesce(parse_csv_header(col("records")), array())
    file_stats = materialize(
        parsed_files.select(
            "file_id",
            "user_name",
            "file_name",
            greatest(size("records") - 1, lit(0)).alias("n_records"),
            array_except(lit(list(PLAY_PATHS.values())), header).alias(
                "missing_columns"
            ),
            sha2("csv_text", 256).alias("digest"),
        )
    )
    dedup_keys = ["user_name", "file_name", "digest"]
    first_file_ids = file_stats.groupBy(*dedup_keys).agg(
        F.min("file_id").alias("first_id")
    )
    duplicate_of = nullif("first_id", "file_id").alias("repeats_file_id")
    return lookup_join(file_stats, first_file_ids, dedup_keys).select(
        *file_stats.drop("digest").columns, duplicate_of
    )
