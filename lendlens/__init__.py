"""Spark jobs, audits and reports for a micro-lending dashboard."""

from lendlens.session import build_session
from lendlens.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
