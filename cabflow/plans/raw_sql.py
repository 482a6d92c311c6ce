"""DuckDB statements stating what the raw-table jobs return (tests compare them)."""

TYPED_COLUMNS_SQL = """
        CAST(CAST(vendorid AS DECIMAL(38,0)) AS INTEGER) AS vendor_id,
        tpep_pickup_datetime,
        tpep_dropoff_datetime,
        CAST(trip_distance AS DECIMAL(10,2)) AS trip_distance,
        CAST(CAST(passenger_count AS DECIMAL(38,0)) AS INTEGER) AS passenger_count,
        CAST(pickup_longitude AS DECIMAL(18,15)) AS pickup_longitude,
        CAST(pickup_latitude AS DECIMAL(18,15)) AS pickup_latitude,
        CAST(dropoff_longitude AS DECIMAL(18,15)) AS dropoff_longitude,
        CAST(dropoff_latitude AS DECIMAL(18,15)) AS dropoff_latitude,
        CAST(CAST(ratecodeid AS DECIMAL(38,0)) AS INTEGER) AS ratecode_id,
        store_and_fwd_flag,
        CAST(CAST(payment_type AS DECIMAL(38,0)) AS INTEGER) AS payment_type,
        CAST(fare_amount AS DECIMAL(10,2)) AS fare_amount,
        CAST(extra AS DECIMAL(10,2)) AS extra,
        CAST(mta_tax AS DECIMAL(10,2)) AS mta_tax,
        CAST(tip_amount AS DECIMAL(10,2)) AS tip_amount,
        CAST(tolls_amount AS DECIMAL(10,2)) AS tolls_amount,
        CAST(improvement_surcharge AS DECIMAL(10,2)) AS improvement_surcharge,
        CAST(total_amount AS DECIMAL(10,2)) AS total_amount,
        created_timestamp"""

CAST_RAW_TRIPS_SQL = "SELECT" + TYPED_COLUMNS_SQL + "\nFROM taxi_trips_raw"

RAW_ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM taxi_trips_raw"

HIGH_WATER_MARK_SQL = "SELECT MAX(created_timestamp) AS mark FROM taxi_trips_raw"

ROWS_AFTER_MARK_SQL = "SELECT * FROM taxi_trips_raw WHERE created_timestamp > TIMESTAMP '2016-02-01 00:00:00'"

STAMP_LOAD_TIME_SQL = (
    "SELECT * REPLACE (COALESCE(created_timestamp, TIMESTAMP '2016-03-06 00:00:00') AS created_timestamp) FROM taxi_trips_raw"
)

_TEXT = [
    "vendorid", "passenger_count", "trip_distance", "pickup_longitude", "pickup_latitude", "ratecodeid",
    "store_and_fwd_flag", "dropoff_longitude", "dropoff_latitude", "payment_type", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "source_file",
]
NORMALIZE_NULL_TOKENS_SQL = (
    "SELECT * REPLACE ("
    + ", ".join(f"CASE WHEN trim({c}) IN ('', '\\N', 'NULL', 'null') THEN NULL ELSE {c} END AS {c}" for c in _TEXT)
    + ") FROM taxi_trips_raw"
)

DEFAULT_VENDOR_ID_SQL = """
SELECT source_file, CAST(CAST(vendorid AS DECIMAL(38,0)) AS INTEGER) AS vendor_code,
       COALESCE(CAST(CAST(vendorid AS DECIMAL(38,0)) AS INTEGER), 1) AS vendor_id
FROM taxi_trips_raw"""

_POSITIVE_MEAN = """(SELECT CASE WHEN n > 0 THEN CAST(((20 * s + n) // (2 * n)) / 10.0 AS DECIMAL(11,1)) END
     FROM (SELECT CAST(SUM(c) FILTER (WHERE c > 0) AS HUGEINT) AS s, COUNT(*) FILTER (WHERE c > 0) AS n
           FROM (SELECT CAST(CAST(passenger_count AS DECIMAL(38,0)) AS INTEGER) AS c FROM taxi_trips_raw)))"""

MEAN_POSITIVE_PASSENGERS_SQL = f"SELECT {_POSITIVE_MEAN} AS mean_passengers"

IMPUTE_PASSENGER_COUNT_SQL = f"""
SELECT c AS passenger_count,
       CASE WHEN c = 0 THEN {_POSITIVE_MEAN} ELSE CAST(c AS DECIMAL(11,1)) END AS imputed_passenger_count
FROM (SELECT CAST(CAST(passenger_count AS DECIMAL(38,0)) AS INTEGER) AS c FROM taxi_trips_raw)"""

_TYPED = "(SELECT" + TYPED_COLUMNS_SQL + "\nFROM taxi_trips_raw)"

DEDUPE_LATEST_TRIP_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude
        ORDER BY created_timestamp DESC NULLS LAST, total_amount DESC NULLS LAST,
                 tpep_dropoff_datetime ASC NULLS LAST, trip_distance ASC NULLS LAST,
                 passenger_count ASC NULLS LAST, dropoff_longitude ASC NULLS LAST,
                 dropoff_latitude ASC NULLS LAST, ratecode_id ASC NULLS LAST,
                 store_and_fwd_flag ASC NULLS LAST, payment_type ASC NULLS LAST,
                 fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST,
                 tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST,
                 improvement_surcharge ASC NULLS LAST) AS rn
    FROM {_TYPED} WHERE created_timestamp IS NOT NULL)
WHERE rn = 1"""

CALENDAR_ATTRIBUTES_SQL = """
SELECT d AS date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(isoyear(d) AS INTEGER) AS iso_year,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day, CAST(week(d) AS INTEGER) AS iso_week,
       CAST(d - (isodow(d) - 1) * INTERVAL 1 DAY AS DATE) AS week_start_date,
       CAST(d + (7 - isodow(d)) * INTERVAL 1 DAY AS DATE) AS week_end_date
FROM (SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS d FROM taxi_trips_raw WHERE tpep_pickup_datetime IS NOT NULL)"""

PAYMENT_TYPE_NAMES_SQL = """
SELECT c AS payment_type_id,
    CASE c WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
        WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' ELSE 'Other' END AS payment_type_name,
    COUNT(*) AS trips
FROM (SELECT CAST(CAST(payment_type AS DECIMAL(38,0)) AS INTEGER) AS c FROM taxi_trips_raw) GROUP BY c"""

VENDOR_NAMES_SQL = """
SELECT c AS vendor_id,
    CASE c WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.' ELSE 'Unknown' END AS vendor_name,
    COUNT(*) AS trips
FROM (SELECT COALESCE(CAST(CAST(vendorid AS DECIMAL(38,0)) AS INTEGER), 1) AS c FROM taxi_trips_raw) GROUP BY c"""

CHECK_UNIQUE_TRIP_KEY_SQL = f"""
SELECT vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude, COUNT(*) AS rows
FROM {_TYPED} WHERE created_timestamp IS NOT NULL
GROUP BY ALL HAVING COUNT(*) > 1"""

EXACT_DUPLICATE_RAW_ROWS_SQL = """
SELECT source_file, vendorid, tpep_pickup_datetime, pickup_longitude, pickup_latitude, created_timestamp, copies
FROM (SELECT *, COUNT(*) AS copies FROM taxi_trips_raw GROUP BY ALL HAVING COUNT(*) > 1)"""

