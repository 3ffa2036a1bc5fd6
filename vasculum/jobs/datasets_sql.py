"""DuckDB reference queries for the dataset jobs."""

from vasculum.jobs.shared_sql import (
    IS_CLUSTERED,
    SPECIMEN_CTES,
    build_provenance_subquery,
)

DATASET_TABLE = f"""
SELECT datasetkey, license, license_url, source_url, name
FROM (SELECT DISTINCT datasetkey FROM occurrences WHERE datasetkey IS NOT NULL)
LEFT JOIN {build_provenance_subquery("dataset_payloads")} ON id = datasetkey"""

DOWNLOAD_PROVENANCE = f"""
SELECT id AS download_id, license, license_url, source_url FROM {build_provenance_subquery("download_payloads")}"""

DATASET_CONTRIBUTIONS = f"""
WITH {SPECIMEN_CTES}
SELECT cluster_stage1_id, datasetkey, name, 'https://specimens.example/dataset/' || datasetkey AS url,
       count(*) AS record_count
FROM specimens JOIN ({DATASET_TABLE}) USING (datasetkey) WHERE {IS_CLUSTERED} GROUP BY ALL"""
