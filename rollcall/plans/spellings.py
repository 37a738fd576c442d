"""Reports on ingested values that pass validation but have inconsistent formats or spellings."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import spellings
from rollcall.plans.common import SPACES
from rollcall.sources.dataset import read_table


def contact_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by postcode and phone format per country, flagging the most common formats."""
    return spellings.profile_contact_formats(
        read_table(spark, data_dir, "created_users")
    )


CONTACT_FORMAT_PROFILE_SQL = """
WITH counts AS (
    SELECT country, field_name,
        regexp_replace(regexp_replace(contact, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
        count(*) AS row_count
    FROM (
        SELECT country, unnest(['post_code', 'phone']) AS field_name,
            unnest([post_code, phone]) AS contact
        FROM created_users
    )
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER peers AS row_share,
    coalesce(shape, '') <> ''
        AND row_number() OVER (peers ORDER BY coalesce(shape, '') = '', row_count DESC, shape) = 1
        AS is_usual
FROM counts WINDOW peers AS (PARTITION BY country, field_name)
"""


def country_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map country spelling variants, which split daily summary counts, to a canonical spelling."""
    return spellings.map_country_variants(read_table(spark, data_dir, "created_users"))


COUNTRY_SPELLING_VARIANTS_SQL = f"""
SELECT *, first_value(country) OVER (alike ORDER BY row_count DESC, country) AS canonical,
    (sum(row_count) OVER alike)::BIGINT AS group_rows
FROM (SELECT country, count(*) AS row_count FROM created_users GROUP BY country)
WINDOW alike AS (PARTITION BY lower(nfc_normalize(trim(country, {SPACES}))))
"""


def email_domain_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email domains that are likely typos of a much more common domain."""
    return spellings.find_domain_typos(read_table(spark, data_dir, "created_users"))


EMAIL_DOMAIN_TYPOS_SQL = """
WITH domains AS (
    SELECT lower(split_part(email, '@', -1)) AS name, count(*) AS size
    FROM created_users WHERE contains(email, '@') GROUP BY 1
)
SELECT rare.name AS email_domain, rare.size AS row_count,
    common.name AS suggested_domain, common.size AS suggested_rows
FROM domains rare JOIN domains common ON common.size >= 20 * rare.size
WHERE list_bool_or([
    left(rare.name, i) = left(common.name, i) AND (
        substr(rare.name, i + 2) IN (substr(common.name, i + 1), substr(common.name, i + 2))
        OR substr(rare.name, i + 1) = substr(common.name, i + 2)
    )
    FOR i IN range(length(rare.name) + 1)
])
QUALIFY row_number() OVER (PARTITION BY rare.name ORDER BY common.size DESC, common.name) = 1
"""
