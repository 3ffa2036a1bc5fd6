"""DuckDB reference queries for the export jobs."""

from vasculum.jobs.shared_sql import (
    ATTRIBUTION_CTES,
    IS_CLUSTERED,
    SPECIMEN_CTES,
    SURNAME,
)

EXPORTED_LOCALITIES = f"""
WITH {SPECIMEN_CTES}
SELECT cluster_stage1_id, gbifid, eventdate, recordedby, {SURNAME}, recordnumber,
       main_number AS recordnumber_mainnumber, locality, decimallatitude, decimallongitude,
       catalognumber, scientificname
FROM facts WHERE {IS_CLUSTERED}"""

EXPORTED_CLAIMS = f"""
WITH {ATTRIBUTION_CTES}
SELECT cluster_stage1_id, gbifid, 'recordedBy' AS predicate, profile_object AS profile
FROM specimens LEFT JOIN trip_people USING (cluster_stage1_id) WHERE {IS_CLUSTERED}"""
