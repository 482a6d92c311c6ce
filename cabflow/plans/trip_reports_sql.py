"""DuckDB statements stating what the trip report and check jobs return."""

from cabflow import schemas as S
from cabflow.plans.star_sql import DIM_DATE_CTE, FACT_CTE, LOCATION_KEY, STAGED_TRIPS_CTE, TRIP_KEY

STAGED = "WITH" + STAGED_TRIPS_CTE
STAR = "WITH" + STAGED_TRIPS_CTE + DIM_DATE_CTE + FACT_CTE
KEY = ", ".join(S.NATURAL_KEY)

TRIP_SURROGATE_KEYS_SQL = STAGED + f"\nSELECT {KEY}, {TRIP_KEY} AS trip_id, {LOCATION_KEY} AS location_id FROM staged"

TRIP_DURATION_AND_SPEED_SQL = STAGED + f"""
SELECT {KEY}, minutes AS trip_duration_minutes,
    CASE WHEN minutes > 0 THEN CAST(CAST(sign(n) * ((2 * abs(n) + m) // (2 * m)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END
        AS trip_speed_mph
FROM (
    SELECT *, CAST(trip_distance * 1000000 AS HUGEINT) * 60 AS n, CAST(minutes AS HUGEINT) * 10000 AS m
    FROM (SELECT *, CAST(datediff('minute', date_trunc('minute', tpep_pickup_datetime),
                                  date_trunc('minute', tpep_dropoff_datetime)) AS BIGINT) AS minutes FROM staged)
)"""

CHECK_ACCEPTED_VENDOR_SQL = STAGED + f"\nSELECT {KEY} FROM staged WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (1, 2)"

CHECK_PASSENGER_RANGE_SQL = STAGED + f"""
SELECT {KEY}, passenger_count FROM staged WHERE passenger_count IS NOT NULL AND (passenger_count < 0 OR passenger_count > 9)"""

CHECK_DROPOFF_NOT_BEFORE_PICKUP_SQL = STAGED + f"""
SELECT {KEY}, tpep_dropoff_datetime FROM staged WHERE NOT COALESCE(tpep_dropoff_datetime >= tpep_pickup_datetime, TRUE)"""

CHECK_PICKUP_STRICTLY_BEFORE_DROPOFF_SQL = STAGED + f"""
SELECT {KEY}, tpep_dropoff_datetime FROM staged WHERE tpep_dropoff_datetime <= tpep_pickup_datetime"""

CHECK_NON_ZERO_COORDINATES_SQL = STAGED + "\n" + "\nUNION ALL\n".join(
    f"SELECT {KEY}, '{c}' AS column_name FROM staged WHERE {c} = 0" for c in S.COORDINATES
)

CHECK_NOT_NULL_STAGING_SQL = STAGED + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM staged"
    for c in S.TRIP_COLUMNS
    if c != "passenger_count"
)

CHECK_UNIQUE_DIMENSION_KEYS_SQL = STAGED + f""",
keyed AS (
    SELECT CAST(CAST(strftime(tpep_pickup_datetime, '%Y%m%d') AS INTEGER) AS VARCHAR) AS dim_date,
           {LOCATION_KEY} AS dim_location,
           CAST(payment_type AS VARCHAR) AS dim_payment_type,
           CAST(vendor_id AS VARCHAR) AS dim_vendor,
           created_timestamp
    FROM staged
),
long AS (
    SELECT 'dim_date' AS dimension, dim_date AS key_value, created_timestamp FROM keyed
    UNION ALL SELECT 'dim_location', dim_location, created_timestamp FROM keyed
    UNION ALL SELECT 'dim_payment_type', dim_payment_type, created_timestamp FROM keyed
    UNION ALL SELECT 'dim_vendor', dim_vendor, created_timestamp FROM keyed
)
SELECT dimension, key_value, COUNT(*) AS copies
FROM (SELECT DISTINCT dimension, key_value, created_timestamp FROM long WHERE key_value IS NOT NULL)
GROUP BY dimension, key_value HAVING COUNT(*) > 1"""

FARE_TOTAL_MISMATCH_SQL = STAGED + f"""
SELECT {KEY}, total_amount,
    CAST(fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge AS DECIMAL(14,2)) AS computed_total
FROM staged
WHERE total_amount <> fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge"""

HOURLY_PICKUP_PROFILE_SQL = STAGED + """
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS iso_dow, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       COUNT(*) AS trips,
       CAST(SUM(CASE WHEN trip_distance >= 0 THEN trip_distance END) AS DOUBLE)
           / COUNT(CASE WHEN trip_distance >= 0 THEN trip_distance END) AS avg_distance
FROM staged WHERE tpep_pickup_datetime <> TIMESTAMP '1900-01-01 00:00:00'
GROUP BY 1, 2"""

TIP_SHARE_BY_PAYMENT_TYPE_SQL = STAR + """
SELECT payment_type_id, COUNT(*) AS trips,
       CAST(SUM(tip_amount) AS DOUBLE) / CAST(SUM(fare_amount) AS DOUBLE) AS tip_share
FROM fact WHERE fare_amount > 0 GROUP BY payment_type_id"""

DAILY_TRIP_REVENUE_SQL = STAR + """
SELECT d.date, COUNT(*) AS trips, CAST(SUM(f.fare_amount) AS DECIMAL(20,2)) AS fare_total,
       CAST(SUM(f.tip_amount) AS DECIMAL(20,2)) AS tip_total, CAST(SUM(f.total_amount) AS DECIMAL(20,2)) AS total_amount_total,
       CAST(SUM(f.trip_speed_mph) AS DOUBLE) / CAST(COUNT(f.trip_speed_mph) AS DOUBLE) AS avg_speed
FROM fact f JOIN dim_date d USING (date_id) GROUP BY d.date"""

WEEKLY_TRIPS_BY_VENDOR_SQL = STAR + """
SELECT year_num, week_num, vendor_id, trips,
       CAST(trips AS DOUBLE) / CAST(SUM(trips) OVER (PARTITION BY year_num, week_num) AS DOUBLE) AS share
FROM (SELECT d.year AS year_num, d.week AS week_num, f.vendor_id, COUNT(f.trip_id) AS trips
      FROM fact f JOIN dim_date d USING (date_id) GROUP BY 1, 2, 3)"""

PAYMENT_MIX_BY_WEEK_SQL = STAR + """,
dim_payment_type AS (
    SELECT DISTINCT payment_type AS payment_type_id,
        CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' ELSE 'Other' END AS payment_type_name
    FROM staged
)
SELECT d.year AS year_num, d.week AS week_num, p.payment_type_name, COUNT(*) AS trips,
       CAST(SUM(f.fare_amount) AS DECIMAL(20,2)) AS fare_total, CAST(SUM(f.tip_amount) AS DECIMAL(20,2)) AS tip_total
FROM fact f JOIN dim_date d USING (date_id)
LEFT JOIN dim_payment_type p ON p.payment_type_id IS NOT DISTINCT FROM f.payment_type_id
GROUP BY 1, 2, 3"""

TOP_ROUTES_SQL = STAR + f""",
counts AS (SELECT location_id, COUNT(*) AS trips FROM fact WHERE location_id IS NOT NULL GROUP BY location_id),
route_rank AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY trips DESC, location_id ASC) AS INTEGER) AS rank FROM counts),
routes AS (SELECT DISTINCT {LOCATION_KEY} AS location_id, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude FROM staged)
SELECT r.rank, r.location_id, r.trips, o.pickup_longitude, o.pickup_latitude, o.dropoff_longitude, o.dropoff_latitude
FROM route_rank r JOIN routes o USING (location_id) WHERE r.rank <= 20 ORDER BY r.rank"""

LATE_ARRIVING_TRIPS_SQL = STAGED + """
SELECT created_timestamp, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE tpep_pickup_datetime < created_timestamp - INTERVAL 7 DAY) AS late_trips,
       CAST(MAX(date_sub('day', tpep_pickup_datetime, created_timestamp)) AS INTEGER) AS max_lag_days
FROM staged
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2015-12-01' AND DATE '2016-03-31'
GROUP BY created_timestamp"""

CHECK_FACT_RELATIONSHIPS_SQL = STAR + """
SELECT 'vendor_id' AS column_name, CAST(vendor_id AS VARCHAR) AS key_value, COUNT(*) AS orphan_rows
FROM fact WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM staged WHERE vendor_id IS NOT NULL)
GROUP BY vendor_id
UNION ALL
SELECT 'date_id', CAST(date_id AS VARCHAR), COUNT(*) FROM fact
WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date) GROUP BY date_id"""

