"""Writers: text exports, partitioned and bucketed tables, catalog publishing
and copy-on-write table changes."""
