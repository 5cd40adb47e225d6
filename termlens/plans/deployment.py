"""Bootstrap a warehouse from the portal's CSV exports in a single run."""

from datetime import datetime

from pyspark.sql import DataFrame

from termlens import schemas
from termlens.ingest.loading import load_csv
from termlens.plans.nightly import run_mart
from termlens.session import run_concurrently
from termlens.sources.warehouse import Warehouse


def deploy(
    warehouse: Warehouse,
    log_folder: str,
    directory_folder: str,
    run_time: datetime,
    multipart: bool = False,
) -> DataFrame:
    """Load ``user_logs`` and ``departments`` from CSV, then build the mart from them and return it.

    All three tables are overwritten, so the job is safe to rerun after a partial failure.
    """
    logs, departments = run_concurrently(
        warehouse.spark,
        lambda: load_csv(
            warehouse, log_folder, "user_logs", schemas.LOGS, multipart, replace=True
        ),
        lambda: load_csv(
            warehouse,
            directory_folder,
            "departments",
            schemas.DEPARTMENTS,
            multipart,
            replace=True,
        ),
    )
    return run_mart(warehouse, logs.table, departments.table, run_time, rebuild=True)
