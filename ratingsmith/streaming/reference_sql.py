"""What each streaming job's final table equals, stated in SQL over the input
tables.  Once every row has been processed, the streaming results match
these batch definitions."""

from ratingsmith.functions.metadata import MALFORMED
from ratingsmith.plans import analysis, prepare
from ratingsmith.plans.lookups import SUCCESS_SQL

STREAM_ITEM_STATS_SQL = analysis.ITEM_STATS_SQL

STREAM_BEST_ITEMS_SQL = analysis.BEST_ITEMS_SQL

STREAM_VALIDATE_RATINGS_SQL = prepare.VALIDATE_TRAINING_RATINGS_SQL

STREAM_LATEST_LOOKUP_SQL = """
SELECT anime_id, fetch_id, requested_at, http_status, error FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY anime_id ORDER BY requested_at DESC, fetch_id DESC) AS rn
  FROM api_payloads) WHERE rn = 1
"""

STREAM_LOOKUP_OUTCOMES_HOURLY_SQL = """
SELECT date_trunc('hour', requested_at) AS window_start,
       COUNT(*) AS lookups,
       COUNT(*) FILTER (WHERE http_status = 200 AND error IS NULL) AS ok,
       COUNT(*) FILTER (WHERE NOT COALESCE(http_status = 200 AND error IS NULL, FALSE)) AS failed,
       COUNT(*) FILTER (WHERE http_status IS NULL) AS no_response,
       AVG(latency_ms) AS avg_latency_ms
FROM api_payloads GROUP BY 1
"""

LOOKUP_RETRY_SCHEDULE_SQL = f"""
WITH l AS (SELECT *, {SUCCESS_SQL} AS ok, ROW_NUMBER() OVER (PARTITION BY anime_id ORDER BY requested_at, fetch_id) AS n
           FROM (SELECT DISTINCT * FROM api_payloads)),
     f AS (SELECT anime_id, COUNT(*) AS failures, MAX(n) AS n FROM l
           WHERE n > COALESCE((SELECT MAX(n) FROM l k WHERE k.anime_id = l.anime_id AND k.ok), 0) GROUP BY anime_id)
SELECT anime_id, failures, requested_at AS last_requested_at, COALESCE(error, '{MALFORMED}') AS last_error,
       requested_at + to_hours(CAST(LEAST(168, POW(2, LEAST(failures, 20) - 1)) AS INTEGER)) AS due_at
FROM f JOIN l USING (anime_id, n)
"""
