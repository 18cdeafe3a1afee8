"""Placeloom: import, search and analyse a catalog of points of interest on Apache Spark."""

from placeloom.catalog import Catalog
from placeloom.plans.batch_search import search_all
from placeloom.plans.importing import import_csv, import_deliveries
from placeloom.plans.maintenance import compact, merge_duplicates
from placeloom.plans.responses import paged_responses, respond_in_parts, respond_to_all
from placeloom.plans.search import search
from placeloom.plans.withdrawal import withdraw
from placeloom.session import build_session
from placeloom.sources.catalog_store import CatalogStore

__all__ = [
    "Catalog",
    "CatalogStore",
    "build_session",
    "compact",
    "import_csv",
    "import_deliveries",
    "merge_duplicates",
    "paged_responses",
    "respond_in_parts",
    "respond_to_all",
    "search",
    "search_all",
    "withdraw",
]
