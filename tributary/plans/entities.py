"""Entity specifications: the rules, audits and silver columns of each feed.

An entity is data. Its key, its ordered rejecting rules, the checks that are
audited per run and the conversion of each silver column are listed here; the
staging code is shared by all three feeds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions import (
    clean_string,
    coerce_boolean,
    coerce_numeric,
    coerce_timestamp,
    normalize_metric,
    strip_unicode,
    truncate,
)
from tributary.operators.quality import REASON_COLUMN, AuditedCheck, Rule, flag_repeats, reject_reason
from tributary.sources.feeds import CHANNEL_COLUMNS, COMMENT_COLUMNS, VIDEO_COLUMNS

KEY = "_key"
DUPLICATE = "_is_duplicate"


def _raw_missing(name: str) -> Column:
    """A raw value is missing when NULL or exactly '' (white space counts as present)."""
    return F.col(name).isNull() | (F.col(name) == "")


def _s(name: str) -> Column:
    """The raw value stripped of white space, computed once per row by ``flag_rows``."""
    return F.col("_s_" + name)


def _bad(name: str, parsed: str) -> Column:
    """Present (non-blank after stripping) but unparsable."""
    return F.coalesce(_s(name) != "", F.lit(False)) & F.col(parsed).isNull()


def _negative(parsed: str) -> Column:
    return F.coalesce(F.col(parsed) < 0, F.lit(False))


@dataclass(frozen=True)
class Entity:
    """How one feed is validated and typed on its way to silver."""

    name: str                      # 'channels', 'videos', 'comments'
    feed_table: str                # landed feed table
    silver_table: str              # audit / reject-log name of the target
    key: str                       # silver key column
    raw_columns: Sequence[str]
    parsed_inputs: Sequence[str]                     # raw columns parsed into typed values
    parsed: Callable[[], dict[str, Column]]          # typed values computed once per row
    flags: Callable[[], dict[str, Column]]           # boolean rule outcomes
    rules: Sequence[Rule]                            # message order
    audits: Sequence[AuditedCheck]
    silver: Callable[[], list[tuple[str, Column]]]   # silver columns in table order
    silver_types: Sequence[tuple[str, str]]


def _channel_parsed() -> dict[str, Column]:
    return {}


def _channel_flags() -> dict[str, Column]:
    return {"_f_null_id": F.col(KEY).isNull(), "_f_dup": F.col(DUPLICATE)}


def _channel_silver() -> list[tuple[str, Column]]:
    return [
        ("channel_id", truncate(clean_string(F.col("Id")))),
        ("name", truncate(clean_string(F.col("Name")))),
        ("keywords", clean_string(F.col("Keywords"))),
        ("description", clean_string(F.col("Description"))),
        ("tags", clean_string(F.col("Tags"))),
        ("user_id", clean_string(F.col("UserId"))),
    ]


CHANNELS = Entity(
    name="channels",
    feed_table="channel_feed",
    silver_table="silver.channels",
    key="channel_id",
    raw_columns=CHANNEL_COLUMNS,
    parsed_inputs=(),
    parsed=_channel_parsed,
    flags=_channel_flags,
    rules=(Rule("_f_null_id", "Null channel ID"), Rule("_f_dup", "Duplicate channel ID in batch")),
    audits=(AuditedCheck("silver.channels", "channel_id", "null_check", "_f_null_id"),
            AuditedCheck("silver.channels", "channel_id", "duplicate_check", "_f_dup")),
    silver=_channel_silver,
    silver_types=(("channel_id", "string"), ("name", "string"), ("keywords", "string"),
                  ("description", "string"), ("tags", "string"), ("user_id", "string")),
)


def _video_parsed() -> dict[str, Column]:
    return {
        "_p_views": normalize_metric(_s("ViewsCount"), stripped=True),
        "_p_likes": normalize_metric(_s("LikesCount"), stripped=True),
        "_p_dislikes": normalize_metric(_s("DislikesCount"), stripped=True),
        "_p_length": coerce_numeric(_s("Length"), stripped=True),
        "_p_grab": coerce_timestamp(_s("GrabDate"), stripped=True),
    }


def _video_flags() -> dict[str, Column]:
    return {
        "_f_null_id": F.col(KEY).isNull(),
        "_f_null_channel": _raw_missing("ChannelId"),
        "_f_dup": F.col(DUPLICATE),
        "_f_neg_views": _negative("_p_views"),
        "_f_neg_likes": _negative("_p_likes"),
        "_f_neg_dislikes": _negative("_p_dislikes"),
        "_f_neg_length": _negative("_p_length"),
        "_f_bad_views": _bad("ViewsCount", "_p_views"),
        "_f_bad_likes": _bad("LikesCount", "_p_likes"),
        "_f_bad_dislikes": _bad("DislikesCount", "_p_dislikes"),
        "_f_bad_length": _bad("Length", "_p_length"),
        "_f_bad_grab": _bad("GrabDate", "_p_grab"),
        "_f_bad_type": (_bad("ViewsCount", "_p_views") | _bad("LikesCount", "_p_likes")
                        | _bad("DislikesCount", "_p_dislikes") | _bad("Length", "_p_length")
                        | _bad("GrabDate", "_p_grab")),
    }


def _video_silver() -> list[tuple[str, Column]]:
    return [
        ("video_id", truncate(clean_string(F.col("Id")))),
        ("title", truncate(clean_string(F.col("Title")))),
        ("description", clean_string(F.col("Description"))),
        ("length", F.col("_p_length")),
        ("views_count", F.col("_p_views")),
        ("keywords", clean_string(F.col("Keywords"))),
        ("likes_count", F.col("_p_likes")),
        ("category_id", truncate(clean_string(F.col("CategoryId")))),
        ("dislikes_count", F.col("_p_dislikes")),
        ("user_id", clean_string(F.col("UserId"))),
        ("is_live_content", coerce_boolean(F.col("IsLiveContent"))),
        ("channel_id", truncate(clean_string(F.col("ChannelId")))),
        ("grab_date", F.col("_p_grab")),
    ]


VIDEOS = Entity(
    name="videos",
    feed_table="video_feed",
    silver_table="silver.videos",
    key="video_id",
    raw_columns=VIDEO_COLUMNS,
    parsed_inputs=("ViewsCount", "LikesCount", "DislikesCount", "Length", "GrabDate"),
    parsed=_video_parsed,
    flags=_video_flags,
    rules=(Rule("_f_null_id", "Null video ID"),
           Rule("_f_null_channel", "Null Channel ID"),
           Rule("_f_dup", "Duplicate video ID in batch"),
           Rule("_f_neg_views", "ViewsCount cannot be negative"),
           Rule("_f_neg_likes", "LikesCount cannot be negative"),
           Rule("_f_neg_dislikes", "DislikesCount cannot be negative"),
           Rule("_f_neg_length", "Length cannot be negative"),
           Rule("_f_bad_type", "Data type casting failure")),
    audits=(AuditedCheck("silver.videos", "video_id", "null_check_id", "_f_null_id"),
            AuditedCheck("silver.videos", "channel_id", "null_check_channel", "_f_null_channel"),
            AuditedCheck("silver.videos", "video_id", "duplicate_check", "_f_dup"),
            AuditedCheck("silver.videos", "length", "type_check", "_f_bad_length"),
            AuditedCheck("silver.videos", "views_count", "type_check", "_f_bad_views"),
            AuditedCheck("silver.videos", "grab_date", "type_check", "_f_bad_grab")),
    silver=_video_silver,
    silver_types=(("video_id", "string"), ("title", "string"), ("description", "string"),
                  ("length", "decimal(12,2)"), ("views_count", "bigint"), ("keywords", "string"),
                  ("likes_count", "bigint"), ("category_id", "string"), ("dislikes_count", "bigint"),
                  ("user_id", "string"), ("is_live_content", "boolean"), ("channel_id", "string"),
                  ("grab_date", "timestamp_ntz")),
)


def _comment_parsed() -> dict[str, Column]:
    return {
        "_p_likes": normalize_metric(_s("LikeCount"), stripped=True),
        "_p_grab": coerce_timestamp(_s("GrabDate"), stripped=True),
    }


def _comment_flags() -> dict[str, Column]:
    return {
        "_f_null_id": F.col(KEY).isNull(),
        "_f_null_video": _raw_missing("VideoId"),
        "_f_dup": F.col(DUPLICATE),
        "_f_neg_likes": _negative("_p_likes"),
        "_f_bad_likes": _bad("LikeCount", "_p_likes"),
        "_f_bad_grab": _bad("GrabDate", "_p_grab"),
        "_f_bad_type": _bad("LikeCount", "_p_likes") | _bad("GrabDate", "_p_grab"),
    }


def _comment_silver() -> list[tuple[str, Column]]:
    return [
        ("comment_id", truncate(clean_string(F.col("Id")))),
        ("text", clean_string(F.col("Text"))),
        ("author_name", truncate(clean_string(F.col("AuthorName")))),
        ("author_channel_id", truncate(clean_string(F.col("AuthorChannelId")))),
        ("published_time", truncate(clean_string(F.col("PublishedTime")))),
        ("like_count", F.col("_p_likes")),
        ("video_id", truncate(clean_string(F.col("VideoId")))),
        ("grab_date", F.col("_p_grab")),
    ]


COMMENTS = Entity(
    name="comments",
    feed_table="comment_feed",
    silver_table="silver.comments",
    key="comment_id",
    raw_columns=COMMENT_COLUMNS,
    parsed_inputs=("LikeCount", "GrabDate"),
    parsed=_comment_parsed,
    flags=_comment_flags,
    rules=(Rule("_f_null_id", "Null comment ID"),
           Rule("_f_null_video", "Null Video ID"),
           Rule("_f_dup", "Duplicate comment ID in batch"),
           Rule("_f_neg_likes", "LikeCount cannot be negative"),
           Rule("_f_bad_type", "Data type casting failure")),
    audits=(AuditedCheck("silver.comments", "comment_id", "null_check_id", "_f_null_id"),
            AuditedCheck("silver.comments", "video_id", "null_check_video", "_f_null_video"),
            AuditedCheck("silver.comments", "comment_id", "duplicate_check", "_f_dup"),
            AuditedCheck("silver.comments", "like_count", "type_check", "_f_bad_likes"),
            AuditedCheck("silver.comments", "grab_date", "type_check", "_f_bad_grab")),
    silver=_comment_silver,
    silver_types=(("comment_id", "string"), ("text", "string"), ("author_name", "string"),
                  ("author_channel_id", "string"), ("published_time", "string"),
                  ("like_count", "bigint"), ("video_id", "string"), ("grab_date", "timestamp_ntz")),
)

ENTITIES = (CHANNELS, VIDEOS, COMMENTS)

#: Lineage columns of silver rows.
SILVER_STAMPS = (("_cleansed_at", "timestamp_ntz"), ("_batch_id", "string"))


def silver_schema(entity: Entity) -> str:
    return ", ".join(f"{n} {t}" for n, t in (*entity.silver_types, *SILVER_STAMPS))


def flag_values(raw: DataFrame, entity: Entity) -> DataFrame:
    """The outcomes of those rules of ``entity`` that judge a row by itself: no row is called a repeat."""
    keyed = raw.withColumns({KEY: clean_string(F.col("Id")), DUPLICATE: F.lit(False)})
    keyed = keyed.withColumns({"_s_" + c: strip_unicode(F.col(c)) for c in entity.parsed_inputs})
    return keyed.withColumns(entity.parsed()).withColumns(entity.flags())


def flag_rows(raw: DataFrame, entity: Entity, batch_col: str, order_cols: Sequence[str],
              row_id: str) -> DataFrame:
    """Evaluate every rule of ``entity`` on raw rows and attach ``_reject_reason``.

    The raw columns stay untouched; parsed values (``_p_*``) and rule outcomes
    (``_f_*``) are added once per row so that staging, auditing and quarantine
    all read the same evaluation. Repeats are judged within ``batch_col`` in
    ``order_cols`` order.
    """
    keyed = raw.withColumn(KEY, clean_string(F.col("Id")))
    keyed = flag_repeats(keyed, [batch_col], KEY, order_cols, row_id, DUPLICATE)
    if entity.parsed_inputs:
        keyed = keyed.withColumns({"_s_" + c: strip_unicode(F.col(c)) for c in entity.parsed_inputs})
        keyed = keyed.withColumns(entity.parsed())
    flagged = keyed.withColumns(entity.flags())
    # The reason is computed next to spark_partition_id(), a non-deterministic
    # column, so that Catalyst cannot push a later filter on the reason below this
    # projection: otherwise every parser would be inlined several times into one
    # predicate and exceed the generated-code size limit.
    return flagged.withColumns({REASON_COLUMN: reject_reason(entity.rules), "_task": F.spark_partition_id()})


def conform(valid: DataFrame, entity: Entity, cleansed_at, batch_id, keep: Sequence[str] = ()) -> DataFrame:
    """Typed, cleansed silver rows from valid flagged rows, stamped with batch and time."""
    cols = [expr.alias(name) for name, expr in entity.silver()]
    return valid.select(*[F.col(k) for k in keep], *cols,
                        cleansed_at.cast("timestamp_ntz").alias("_cleansed_at"),
                        batch_id.cast("string").alias("_batch_id"))
