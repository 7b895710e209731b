"""Schemas of the input tables, the catalog and the request log."""

from pyspark.sql import types as T

BOOK_RATINGS = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

RATING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

BOOK_META = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

META_LINES = RATING_LINES

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("year", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("rating_min", T.StringType()),
    T.StructField("rating_max", T.StringType()),
])

REQUEST_USERS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
])

APP_RATINGS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.TimestampType()),
])

CATALOG = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("n_ratings", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

TABLE_SCHEMAS = {
    "book_ratings": BOOK_RATINGS,
    "rating_lines": RATING_LINES,
    "book_meta": BOOK_META,
    "meta_lines": META_LINES,
    "search_requests": SEARCH_REQUESTS,
    "request_users": REQUEST_USERS,
    "app_ratings": APP_RATINGS,
}
