"""Change data capture (CDC) on Spark: load tables, capture their changes and sync them to a data lake."""

from wardlake.spec import SilverRule, TableSpec, record

__all__ = ["SilverRule", "TableSpec", "record"]
