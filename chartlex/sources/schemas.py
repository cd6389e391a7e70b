"""Declared schemas of the tables the jobs read.

Reading with a declared schema skips schema discovery (a Spark job per read) and
pins the column types the jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Daily chart rows: the 25 chart-file fields, then load metadata.
CHART_ENTRIES = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("artists", T.StringType()),
    T.StructField("daily_rank", T.IntegerType()),
    T.StructField("daily_movement", T.IntegerType()),
    T.StructField("weekly_movement", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("is_explicit", T.BooleanType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("album_release_date", T.StringType()),
    T.StructField("danceability", T.FloatType()),
    T.StructField("energy", T.FloatType()),
    T.StructField("key", T.IntegerType()),
    T.StructField("loudness", T.FloatType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("speechiness", T.FloatType()),
    T.StructField("acousticness", T.FloatType()),
    T.StructField("instrumentalness", T.FloatType()),
    T.StructField("liveness", T.FloatType()),
    T.StructField("valence", T.FloatType()),
    T.StructField("tempo", T.FloatType()),
    T.StructField("time_signature", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("ingest_seq", T.LongType()),
])

# Landed chart CSV files, one row per physical line.
CHART_CSV_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Plain-text books, one row per line.
CORPUS_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# Whole documents; only the columns the jobs use.
DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
])

TABLE_SCHEMAS = {
    "chart_entries": CHART_ENTRIES,
    "chart_csv_lines": CHART_CSV_LINES,
    "corpus_lines": CORPUS_LINES,
    "documents": DOCUMENTS,
}
