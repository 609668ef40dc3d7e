"""Commands that load, modify and publish the source tables.

Changes are written to the database if ``--jdbc-url`` is set. Otherwise they go to the store, and their events to the log.
"""

from __future__ import annotations

from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.types import StructType

from wardlake.cli.options import (
    Arguments,
    Site,
    assignment,
    command,
    csv_option,
    database_options,
    log_options,
    option,
    position_option,
    show,
    store_option,
    tables_option,
)
from wardlake.hospital import ID, TABLES, TABLES_BY_NAME
from wardlake.operators import loading
from wardlake.operators.capture import publish_snapshot
from wardlake.operators.mutations import (
    cascade_deletes,
    insert_rows,
    mirror_tables,
    update_rows,
)
from wardlake.operators.sampling import sample_exact
from wardlake.plans.mutations import DEFAULT_SEED
from wardlake.spec import TableSpec, record

REQUEST_ID = "request_id"

_table_option = option("--table", required=True, choices=TABLES_BY_NAME)
_edit_options = (
    store_option,
    database_options,
    log_options,
    position_option,
    _table_option,
)
_where_option = option(
    "--where", required=True, help="SQL condition that selects the rows"
)


@command(
    csv_option,
    store_option,
    database_options,
    option("--strict", action="store_true", help="load nothing if any row is faulty"),
    option(
        "--by-header",
        action="store_true",
        help="take whatever columns the headers name, typed by their content",
    ),
)
def load(site: Site, args: Arguments) -> bool:
    """Load CSV files into the source tables, then copy them to a database if one is configured."""
    folder, store, tables = site.csv_folder(), site.store(), TABLES
    if args.strict:
        if args.by_header:
            raise ValueError(
                "A strict load takes only the declared columns; leave out --by-header"
            )
        validation_results = loading.load_strictly(
            store, loading.read_deliveries(folder, tables)
        )
        for table, result in validation_results.items():
            print(
                f"{table.name}: {result.faulty_rows} of {result.rows_delivered} rows are faulty"
            )
        if any(result.faulty_rows for result in validation_results.values()):
            return False
    else:
        if args.by_header:
            tables = loading.load_with_inferred_schema(
                folder, store, *loading.get_table_declarations(tables)
            )
        else:
            loading.load_folder(folder, store, tables)
        show(loading.load_report(store, tables).orderBy("table_name", "outcome"))
    if args.jdbc_url:
        site.database().replace_atomically(
            {table: store.read(table.name) for table in tables}
        )
    return True


@command(store_option, database_options, csv_option)
def export(site: Site, args: Arguments) -> bool:
    """Export the source tables as CSV files that the loader can read."""
    folder = site.csv_folder()
    folder.export({table: site.read_source(table) for table in TABLES})
    for table in TABLES:
        print(f"{table.name}: {folder.path_of(table.name)}")
    return True


@command(store_option, database_options, log_options, tables_option, position_option)
def snapshot(site: Site, args: Arguments) -> bool:
    """Publish every row of the source tables as a read event."""
    if args.jdbc_url and args.position is None:
        raise ValueError(
            "Give the database's current log position with --position, so that its later changes win"
        )
    publish_snapshot(
        site.log(),
        {table: site.read_source(table) for table in site.tables()},
        args.position,
    )
    return True


@command(database_options, store_option, log_options, tables_option, position_option)
def capture(site: Site, args: Arguments) -> bool:
    """Publish database changes since the last run by diffing against a snapshot in the store."""
    database = site.database()
    source_dfs = {table: database.read(table) for table in site.tables()}
    for table, changes_df in mirror_tables(
        site.store(), site.log(), source_dfs, args.position
    ).items():
        print(f"{table.name}: {changes_df.count()} changes published")
    return True


@command(*_edit_options, csv_option)
def insert(site: Site, args: Arguments) -> bool:
    """Insert rows into a source table, assigning the next available primary keys.

    In place of the primary key, the CSV files have a unique request_id that determines the row order.
    Rows that reference a missing parent are rejected and displayed.
    """
    table = site.tables_by_name[args.table]
    request_schema = StructType(
        [
            *record(**{REQUEST_ID: ID}),
            *(table.schema[name] for name in table.value_columns),
        ]
    )
    request_spec = TableSpec(table.name, request_schema, REQUEST_ID, table.topic_prefix)
    requests_df = loading.parse_rows_strictly(
        site.csv_folder().read(request_spec), request_spec
    )
    result_df = insert_rows(site.transaction(), table, requests_df, REQUEST_ID)
    n_accepted, n_rows = result_df.select(count_if("accepted"), count("*")).first()
    if n_accepted < n_rows:
        show(result_df.where("NOT accepted"))
    print(f"{table.name}: {n_accepted} of {n_rows} rows inserted")
    return n_accepted == n_rows


@command(
    *_edit_options,
    option("--set", required=True, nargs="+", type=assignment, metavar="COLUMN=SQL"),
    _where_option,
    option(
        "--limit", type=int, help="update only this many of the rows, chosen at random"
    ),
    option("--seed", type=int, default=DEFAULT_SEED),
)
def update(site: Site, args: Arguments) -> bool:
    """Update rows of a source table."""
    table = site.tables_by_name[args.table]
    transaction = site.transaction()
    matched_df = transaction.read(table).where(args.where)
    if args.limit is not None:
        matched_df = sample_exact(matched_df, table.key, args.limit, args.seed)
    changes_df = update_rows(
        transaction,
        table,
        matched_df,
        {column: expr(value) for column, value in args.set},
    )
    print(f"{table.name}: {changes_df.count()} rows updated")
    return True


@command(*_edit_options, _where_option)
def delete(site: Site, args: Arguments) -> bool:
    """Delete rows from a source table, cascading to dependent rows."""
    tables = site.tables_by_name
    transaction = site.transaction()
    deletes = cascade_deletes(
        transaction, list(tables.values()), tables[args.table], expr(args.where)
    )
    transaction.commit(deletes)
    for table, deleted_df in deletes.items():
        print(f"{table.name}: {deleted_df.count()} rows deleted")
    return True


COMMANDS = (load, export, snapshot, capture, insert, update, delete)
