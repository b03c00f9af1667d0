"""Fixed schemas of the four stored tables."""

from pyspark.sql import types as T

PRICES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("date", T.DateType()),
])
PRICE_COLUMNS = [f.name for f in PRICES.fields]
# Columns that carry a bar's values; (ticker, date) is the key.
BAR_VALUES = ["open", "close", "adj_close", "low", "high", "volume"]

LISTINGS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
])
LISTING_COLUMNS = [f.name for f in LISTINGS.fields]

BAR_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

PRICE_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# The header line of a delivered end-of-day CSV file.
PRICE_CSV_HEADER = "ticker,open,close,adj_close,low,high,volume,date"

TABLES = {
    "listings": LISTINGS,
    "daily_prices": PRICES,
    "bar_updates": BAR_UPDATES,
    "price_lines": PRICE_LINES,
}
