"""View definitions, mainly for staged rows not yet saved. The views reflect changes to their source tables."""

from pyspark.sql import SparkSession

from playlog.functions.keys import ARTIST_KEY_SQL, PLAY_KEY_SQL
from playlog.schemas import ARTIST_COLUMNS, TABLES

# Duplicates of one play can heavily skew either table. DISTINCT deduplicates the history side. Skewed staging
# partitions are split by adaptive query execution, which requires a dedicated shuffle on both sides of the join.
# Joining on unix_date() rather than on the grouped date column forces that shuffle.
UNSAVED_PLAYS_VIEW = f"""
    CREATE OR REPLACE VIEW {{view}} AS
    WITH staged AS (
        SELECT {PLAY_KEY_SQL} AS surrogate_key, {", ".join(TABLES["plays_stage"])} FROM {{stage}}
    ), saved AS (
        SELECT DISTINCT user_name, {{saved_day}} AS saved_day, surrogate_key
        FROM {{history}}
        WHERE array_contains((SELECT collect_set(CAST(dt_listen AS date)) FROM {{stage}}), {{saved_day}})
    )
    SELECT staged.* FROM staged LEFT ANTI JOIN saved
        ON saved.user_name = staged.user_name
        AND unix_date(saved.saved_day) = unix_date(CAST(staged.dt_listen AS date))
        AND saved.surrogate_key = staged.surrogate_key
"""

UNSAVED_ARTISTS_VIEW = f"""
    CREATE OR REPLACE VIEW {{view}} AS
    SELECT * FROM (SELECT {ARTIST_KEY_SQL} AS surrogate_key, {", ".join(ARTIST_COLUMNS)} FROM {{stage}})
    LEFT ANTI JOIN {{artists}} USING (surrogate_key)
"""


def publish_unsaved_plays(
    spark: SparkSession, view: str, stage: str, history: str
) -> None:
    """Create or replace the unsaved plays view. A partitioned history table is pruned to the staged dates."""
    date_expr = (
        "listen_date"
        if "listen_date" in spark.table(history).columns
        else "CAST(dt_listen AS date)"
    )
    spark.sql(
        UNSAVED_PLAYS_VIEW.format(
            view=view, stage=stage, history=history, saved_day=date_expr
        )
    )


def publish_unsaved_artists(
    spark: SparkSession, view: str, stage: str, artists: str
) -> None:
    """Create or replace the unsaved artists view."""
    spark.sql(UNSAVED_ARTISTS_VIEW.format(view=view, stage=stage, artists=artists))


def build_adopted_union_sql(
    base_query: str, column_exprs: list[str], adopted_table: str
) -> str:
    """Build SQL that unions ``base_query`` with ``column_exprs`` selected from an adopted table."""
    return (
        f"SELECT {', '.join(column_exprs)} FROM {adopted_table} UNION ALL {base_query}"
    )


def build_apply_changes_sql(base_query: str, key: str, changes_table: str) -> str:
    """Build SQL that applies the latest change for each key as an upsert on top of ``base_query``."""
    return f"""
        SELECT * FROM ({base_query}) LEFT ANTI JOIN {changes_table} USING ({key})
        UNION ALL
        SELECT * EXCEPT (change_no, age) FROM (
            SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY change_no DESC) AS age FROM {changes_table}
        ) WHERE age = 1
    """
