"""Declared schemas of the inputs and of the metadata documents.

Inputs are always read with these schemas, never inferred, so a scan over a
large folder starts without an inference pass and column types cannot drift
between files.
"""

from pyspark.sql import types as T

# Title catalog, as stored.
CATALOG = T.StructType(
    [
        T.StructField("anime_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("english_name", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("studios", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("episodes", T.StringType()),
        T.StructField("aired", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("members", T.LongType()),
    ]
)

# Shared ratings file and personal rating lists: raw score text.
RAW_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("anime_id", T.LongType()),
        T.StructField("rating", T.StringType()),
    ]
)

# Log of metadata lookups against the remote title service.
LOOKUPS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("anime_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("latency_ms", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Ratings after casting: what every statistic and the model consume.
RATINGS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
    ]
)

# All CSV text columns, for files read "as the recommender does".
TEXT_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("anime_id", T.StringType()),
        T.StructField("rating", T.StringType()),
    ]
)

_NAMED = T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))

# The fields of a lookup answer that the enrichment uses.  Scalars are read
# as text so numbers keep the form they were written in (12, 8.0, 7.83).
METADATA_DATA = T.StructType(
    [
        T.StructField("title_english", T.StringType()),
        T.StructField("synopsis", T.StringType()),
        T.StructField("episodes", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("score", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("genres", _NAMED),
        T.StructField("studios", _NAMED),
        T.StructField(
            "images",
            T.StructType(
                [
                    T.StructField(
                        "jpg",
                        T.StructType([T.StructField("large_image_url", T.StringType())]),
                    )
                ]
            ),
        ),
        T.StructField(
            "trailer",
            T.StructType(
                [
                    T.StructField("url", T.StringType()),
                    T.StructField("embed_url", T.StringType()),
                ]
            ),
        ),
    ]
)

METADATA_DOCUMENT = T.StructType([T.StructField("data", METADATA_DATA)])
