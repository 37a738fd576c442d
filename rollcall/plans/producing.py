"""Plans for parsing source API responses and publishing sign-ups to the user topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollcall.functions.avro import extract_schema_id, get_user_schema
from rollcall.functions.documents import Json
from rollcall.jobs import producer
from rollcall.operators import responses
from rollcall.operators.json_paths import profile_json_paths
from rollcall.operators.messages import decode_messages
from rollcall.operators.responses import SOURCE_PATHS
from rollcall.plans.common import RESPONSES, SCHEMA_ID
from rollcall.schemas import USER_FIELDS
from rollcall.sources.dataset import read_table, stream_table
from rollcall.sources.loads import LoadTable
from rollcall.sources.scratch import new_scratch_path
from rollcall.sources.topics import FolderTopic
from rollcall.streaming.producer import (
    PRODUCER_METRICS_SCHEMA,
    compute_running_totals,
    start_producer,
)
from rollcall.streaming.runner import Progress

_SOURCE_TEXTS = ", ".join(
    f"if(json_type(result, '$.{path}') = 'VARCHAR', result ->> '$.{path}', NULL) AS {name}"
    for name, path in SOURCE_PATHS.items()
    if name != "post_code"
)
_SOURCE_FIELDS = ", ".join(SOURCE_PATHS)

# Defines the `outcomes` CTE: one row per result, or a single row for a response with no results.
OUTCOMES = rf"""{RESPONSES}, documents AS (
    SELECT *, if(json_valid(body), body, NULL) AS document, CASE
        WHEN http_status IS NULL OR http_status BETWEEN 400 AND 599 THEN 'fetch_failed'
        WHEN document IS NULL THEN 'bad_json'
        WHEN coalesce(json_array_length(document, '$.results'), 0) = 0 THEN 'no_result'
    END AS fault
    FROM responses
), results AS (
    SELECT response_id, fetched_at, fault, unnest(items) AS result,
        (generate_subscripts(items, 1) - 1)::INT AS result_no
    FROM (
        SELECT *, if(fault IS NULL, json_extract(document, '$.results[*]'), [NULL]) AS items
        FROM documents
    )
), texts AS (
    SELECT *, {_SOURCE_TEXTS}, CASE
        WHEN json_type(result, '$.location.postcode') = 'NULL' THEN 'None'
        WHEN json_type(result, '$.location.postcode') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        THEN result ->> '$.location.postcode'
    END AS post_code
    FROM results
), outcomes AS (
    SELECT * REPLACE (registered AS registered_date), coalesce(fault, CASE
        WHEN list_count([{_SOURCE_FIELDS}]) < 10 THEN 'bad_field'
        WHEN registered IS NULL THEN 'bad_date'
    END) AS reason
    FROM (
        SELECT *, CASE WHEN regexp_full_match(
            registered_date,
            '\d{{4}}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
        ) THEN timezone('UTC', try_cast(
            regexp_replace(registered_date, '(\.\d{{3}})\d+', '\1') AS TIMESTAMPTZ
        )) END AS registered
        FROM texts
    )
)"""


def scan_raw_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first result of each usable response as JSON."""
    first_results_df = responses.extract_first_results(
        read_table(spark, data_dir, "api_responses")
    )
    raw_user = Json(col("result")).printed().alias("raw_user")
    return responses.filter_mapped(first_results_df).select(
        "response_id", "fetched_at", raw_user
    )


def normalize_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the first user in each response into a typed record."""
    outcomes_df = responses.map_responses(read_table(spark, data_dir, "api_responses"))
    return responses.filter_mapped(outcomes_df).select("response_id", *SOURCE_PATHS)


NORMALIZE_USERS_SQL = f"""
WITH {OUTCOMES}
SELECT response_id, {_SOURCE_FIELDS} FROM outcomes WHERE reason IS NULL AND result_no = 0
"""


def normalize_all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all users in each response into typed records, dropping only the invalid results."""
    results_df = responses.explode_results(read_table(spark, data_dir, "api_responses"))
    mapped_df = responses.filter_mapped(responses.map_results(results_df))
    return mapped_df.select("response_id", "result_no", *SOURCE_PATHS)


NORMALIZE_ALL_RESULTS_SQL = f"""
WITH {OUTCOMES}
SELECT response_id, result_no, {_SOURCE_FIELDS} FROM outcomes WHERE reason IS NULL
"""


def stamp_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mapped users with a generated id and `created_at` set to the fetch time."""
    outcomes_df = responses.map_responses(read_table(spark, data_dir, "api_responses"))
    return responses.add_id_and_timestamp(responses.filter_mapped(outcomes_df)).select(
        "response_id", *USER_FIELDS
    )


def reject_unmappable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unmappable response in full with the first applicable rejection reason."""
    return responses.filter_rejected(
        responses.map_responses(read_table(spark, data_dir, "api_responses"))
    )


REJECT_UNMAPPABLE_SQL = f"""
WITH {OUTCOMES}
SELECT responses.*, reason FROM responses JOIN outcomes USING (response_id)
WHERE reason IS NOT NULL AND result_no = 0
"""


def reject_unmappable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unmappable responses and return their ids and rejection reasons."""
    quarantine_table = LoadTable(
        spark, new_scratch_path(spark, "rejects"), producer.REJECTED_RESPONSE_SCHEMA
    )
    producer.quarantine_responses(
        read_table(spark, data_dir, "api_responses"), quarantine_table
    )
    return quarantine_table.read().select("response_id", "reason")


REJECT_UNMAPPABLE_RESPONSES_SQL = f"""
WITH {OUTCOMES}
SELECT response_id, reason FROM outcomes WHERE reason IS NOT NULL AND result_no = 0
"""


def produce_user_topic(
    spark: SparkSession, data_dir: str, schema_id: int = SCHEMA_ID
) -> DataFrame:
    """Run the producer and return the decoded messages from its topic."""
    schema = get_user_schema(schema_id)
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    producer.produce(read_table(spark, data_dir, "api_responses"), topic, schema)
    return decode_messages(topic.read(), schema).select(
        col("msg_key").cast("string"),
        extract_schema_id("msg_value").alias("schema_id"),
        *USER_FIELDS,
    )


def publish_count(
    spark: SparkSession, data_dir: str, schema_id: int = SCHEMA_ID
) -> DataFrame:
    """Run the producer and return the sent and skipped counts collected during the write."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    responses_df = read_table(spark, data_dir, "api_responses")
    metrics = producer.produce(responses_df, topic, get_user_schema(schema_id))
    count_cols = (
        lit(count).cast("bigint").alias(name)
        for name, count in metrics._asdict().items()
    )
    return spark.range(1).select(*count_cols)


PUBLISH_COUNT_SQL = f"""
WITH {OUTCOMES}
SELECT count(*) - count(reason) AS sent, count(reason) AS skipped FROM outcomes WHERE result_no = 0
"""


def publish_progress(
    spark: SparkSession, data_dir: str, schema_id: int = SCHEMA_ID
) -> DataFrame:
    """Run the streaming producer and return hourly counts with a running total of sent messages."""
    work_dir = new_scratch_path(spark, "producer")
    metrics_table = LoadTable(spark, f"{work_dir}/tallies", PRODUCER_METRICS_SCHEMA)
    start_producer(
        stream_table(spark, data_dir, "api_responses"),
        FolderTopic(spark, f"{work_dir}/topic"),
        get_user_schema(schema_id),
        metrics_table,
        Progress.until_caught_up(f"{work_dir}/progress"),
    ).awaitTermination()
    return compute_running_totals(metrics_table.read())


PUBLISH_PROGRESS_SQL = f"""
WITH {OUTCOMES}, hours AS (
    SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetched,
        count(*) - count(reason) AS sent, count(reason) AS skipped
    FROM outcomes WHERE result_no = 0 GROUP BY ALL
)
SELECT *, (sum(sent) OVER (ORDER BY hour_start))::BIGINT AS sent_so_far FROM hours
"""


def source_failure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of repeated source API failures to help explain downstream data gaps."""
    return responses.find_failure_periods(read_table(spark, data_dir, "api_responses"))


SOURCE_FAILURE_SPELLS_SQL = f"""
WITH {RESPONSES}, failed AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (ORDER BY fetched_at) + INTERVAL 30 MINUTE AS anew
    FROM responses WHERE http_status IS NULL OR http_status BETWEEN 400 AND 599
)
SELECT min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS failures,
    count(*) - count(http_status) AS unanswered, count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status >= 500) AS server_errors
FROM (SELECT *, count(*) FILTER (anew) OVER (ORDER BY fetched_at) AS spell FROM failed)
GROUP BY spell HAVING failures >= 2
"""


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON paths and types, with first and last seen dates, to detect schema drift."""
    return profile_json_paths(read_table(spark, data_dir, "api_responses"))


RESPONSE_SCHEMA_DRIFT_SQL = f"""
WITH RECURSIVE {RESPONSES}, nodes AS (
    SELECT response_id, fetched_at::DATE AS day, NULL::VARCHAR AS json_path, body::JSON AS node
    FROM responses WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
    UNION ALL
    SELECT response_id, day, unnest(paths), unnest(children)
    FROM (
        SELECT response_id, day, json_type(node) = 'OBJECT' AS is_object,
            if(is_object, json_extract(node, '$.*'), json_extract(node, '$[*]')) AS children,
            if(
                is_object,
                [concat_ws('.', json_path, key) FOR key IN json_keys(node)],
                [json_path || '[]' FOR child IN json_extract(node, '$[*]')]
            ) AS paths
        FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')
    )
)
SELECT json_path,
    CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(node)) END AS json_type,
    count(DISTINCT response_id) AS responses, count(*) AS occurrences,
    min(day) AS first_day, max(day) AS last_day
FROM nodes WHERE json_path IS NOT NULL GROUP BY 1, 2
"""
