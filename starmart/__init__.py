"""A sales warehouse on Spark: CRM and ERP feeds to a star schema, reports and quality checks."""

from starmart.jobs.gold import published_star
from starmart.jobs.refresh import refresh, refresh_from_extract, resume_refresh
from starmart.session import build_session
from starmart.sources.extract import Extract
from starmart.storage.warehouse import Warehouse

__all__ = [
    "Extract",
    "Warehouse",
    "build_session",
    "published_star",
    "refresh",
    "refresh_from_extract",
    "resume_refresh",
]
