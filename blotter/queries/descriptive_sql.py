"""DuckDB reference SQL for the descriptive queries."""

from blotter.queries.shared_sql import (
    COMPLETE_INCIDENTS,
    OUTCOME_AGGREGATES,
    TIMED_INCIDENTS,
)

TYPE_DISTRIBUTION = """
SELECT primary_type, count(*) AS incident_count, count(*) / sum(count(*)) OVER () AS share,
       (row_number() OVER (ORDER BY count(*) DESC, primary_type NULLS FIRST))::INT AS place
FROM incidents
GROUP BY primary_type
"""

_HOTSPOTS_TEMPLATE = """
SELECT {key} AS hotspot, count(*) AS records,
       (row_number() OVER (ORDER BY count(*) DESC, {key}))::INT AS place
FROM incidents
WHERE {key} IS NOT NULL
GROUP BY {key}
QUALIFY place <= 10
"""

LOCATION_HOTSPOTS = _HOTSPOTS_TEMPLATE.format(key="location_description")

BLOCK_HOTSPOTS = _HOTSPOTS_TEMPLATE.format(key="block_address")

YEARLY_COUNTS = """
SELECT report_year, count(*) AS incident_count, count(*) / sum(count(*)) OVER () AS share,
       (row_number() OVER (ORDER BY report_year NULLS FIRST))::INT AS place
FROM incidents
GROUP BY report_year
"""

YEARLY_TREND_SERIES = """
WITH years AS (
    SELECT unnest(generate_series(min(report_year), max(report_year)))::INT AS report_year
    FROM incidents
), series AS (
    SELECT report_year, count(incident_id) AS incident_count,
           lag(count(incident_id)) OVER (ORDER BY report_year) AS previous
    FROM years LEFT JOIN incidents USING (report_year)
    GROUP BY report_year
)
SELECT report_year, incident_count, incident_count - previous AS delta,
       (incident_count - previous) / nullif(previous, 0) AS rel_delta
FROM series
"""

OVERALL_ARREST_RATE = """
SELECT count(*) AS total_records, count(*) FILTER (arrest) AS arrest_records,
       count(*) FILTER (arrest IS NULL) AS unknown_records,
       100 * count(*) FILTER (arrest) / nullif(count(*), 0) AS arrest_rate_pct
FROM incidents
"""

ARREST_RATE_BY_TYPE = f"""
SELECT *, (row_number() OVER (
           ORDER BY arrest_rate DESC NULLS LAST, primary_type NULLS FIRST))::INT AS place
FROM (SELECT primary_type, {OUTCOME_AGGREGATES} FROM incidents GROUP BY primary_type)
WHERE records >= 100
"""

HOURLY_ARREST_PROFILE = f"""
SELECT domestic, hour(event_time)::INT AS event_hour, {OUTCOME_AGGREGATES},
       count(*) / sum(count(*)) OVER (PARTITION BY domestic) AS share
FROM {TIMED_INCIDENTS}
GROUP BY domestic, event_hour
"""

ARREST_RATE_CUBE = f"""
SELECT grouping(primary_type, location_description, district, report_year)::INT AS rolled_up,
       primary_type, location_description, district, report_year, {OUTCOME_AGGREGATES}
FROM incidents
GROUP BY CUBE (primary_type, location_description, district, report_year)
HAVING count(*) > 0
"""

TYPE_MIX_BY_YEAR = """
WITH mix AS (
    SELECT report_year, primary_type, count(*) AS records,
           count(*) / sum(count(*)) OVER (PARTITION BY report_year) AS share,
           avg(arrest::INT) AS arrest_rate
    FROM incidents
    WHERE report_year IS NOT NULL
    GROUP BY report_year, primary_type
)
SELECT mix.*,
       CASE WHEN mix.report_year - 1 IN (SELECT report_year FROM mix)
            THEN coalesce(earlier.share, 0) END AS previous_share,
       earlier.arrest_rate AS previous_arrest_rate
FROM mix LEFT JOIN mix AS earlier
  ON earlier.report_year = mix.report_year - 1
 AND earlier.primary_type IS NOT DISTINCT FROM mix.primary_type
"""

ARREST_RATE_REGIMES = f"""
WITH types AS (
    SELECT primary_type, {OUTCOME_AGGREGATES} FROM incidents
    GROUP BY primary_type HAVING records >= 100 AND labelled > 0
), sides AS (
    SELECT *, CASE WHEN arrest_rate > cut THEN 'high' ELSE 'low' END AS regime
    FROM (SELECT *, unnest((SELECT list(DISTINCT arrest_rate) FROM types)) AS cut FROM types)
), pooled AS (
    SELECT *, sum(arrests) OVER side / sum(labelled) OVER side AS regime_rate
    FROM sides WINDOW side AS (PARTITION BY cut, regime)
)
SELECT primary_type, labelled, arrest_rate, regime, regime_rate
FROM pooled
WHERE cut = (SELECT cut FROM pooled GROUP BY cut
             ORDER BY round(sum(labelled * (arrest_rate - regime_rate) ^ 2), 9), cut LIMIT 1)
"""

FEATURE_GINI_GAIN = f"""
WITH feature_values AS (
    SELECT label, unnest(range(6)) AS listed,
           unnest(['hour', 'primary_type', 'district', 'domestic', 'location_description',
                   'report_year']) AS feature,
           unnest([event_hour::VARCHAR, primary_type, district::VARCHAR, domestic_text,
                   location_description, report_year::VARCHAR]) AS feature_value
    FROM {COMPLETE_INCIDENTS}
), value_rates AS (
    SELECT listed, feature, count(*) AS n, avg(label) AS p
    FROM feature_values GROUP BY listed, feature, feature_value
), gains AS (
    SELECT listed, feature, count(*) AS value_count,
           2 * sum(n * p) / sum(n) * (1 - sum(n * p) / sum(n)) AS impurity_before,
           sum(n * 2 * p * (1 - p)) / sum(n) AS impurity_after
    FROM value_rates GROUP BY listed, feature
)
SELECT feature, value_count, impurity_before, impurity_after,
       (row_number() OVER (ORDER BY round(impurity_after, 12), listed))::INT AS place
FROM gains
"""

DISTRICT_ADJUSTED_ARREST_RATE = """
SELECT district, count(*) AS records, count(*) FILTER (arrest) AS arrests,
       sum(expectation) AS expected_arrests,
       count(*) FILTER (arrest) / nullif(sum(expectation), 0) AS arrest_ratio
FROM (
    SELECT *, avg(arrest::INT) OVER (PARTITION BY primary_type, report_year) AS expectation
    FROM incidents WHERE district IS NOT NULL AND arrest IS NOT NULL
)
GROUP BY district
"""

DISTRICT_BLOCK_HOTSPOTS = """
SELECT district, report_year,
       (row_number() OVER (PARTITION BY district, report_year
                           ORDER BY count(*) DESC, block_address))::INT AS place,
       block_address, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY district, report_year) AS share
FROM incidents
WHERE district IS NOT NULL AND report_year IS NOT NULL AND block_address IS NOT NULL
GROUP BY district, report_year, block_address
QUALIFY place <= 10
"""

BLOCK_CONCENTRATION = """
SELECT block_address, count(*) AS records, row_number() OVER busiest AS place,
       row_number() OVER busiest / count(*) OVER () AS place_share,
       sum(count(*)) OVER busiest / sum(count(*)) OVER () AS cumulative_share
FROM incidents
WHERE block_address IS NOT NULL
GROUP BY block_address
WINDOW busiest AS (ORDER BY count(*) DESC, block_address)
"""

REPEAT_BLOCK_INCIDENTS = f"""
SELECT incident_id, block_address, event_time,
       date_diff('second', max(event_time) OVER earlier, event_time) AS seconds_since_previous,
       count(*) OVER prior_week AS incidents_prior_week
FROM (
    SELECT DISTINCT incident_id, block_address, event_time FROM {TIMED_INCIDENTS}
    WHERE block_address IS NOT NULL AND event_time IS NOT NULL
)
WINDOW earlier AS (PARTITION BY block_address ORDER BY event_time
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING),
       prior_week AS (PARTITION BY block_address ORDER BY event_time
                      RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 SECOND PRECEDING)
"""

DAILY_DISTRICT_SPIKES = f"""
WITH daily AS (
    SELECT district, event_time::DATE AS event_day, count(*) AS records
    FROM {TIMED_INCIDENTS}
    WHERE district IS NOT NULL AND event_time IS NOT NULL
    GROUP BY district, event_day
)
SELECT daily.*, coalesce(sum(earlier.records), 0) / 28 AS baseline,
       daily.records / nullif(baseline, 0) AS spike_ratio
FROM daily LEFT JOIN daily AS earlier
  ON earlier.district = daily.district
 AND earlier.event_day BETWEEN daily.event_day - 28 AND daily.event_day - 1
GROUP BY daily.district, daily.event_day, daily.records
"""
