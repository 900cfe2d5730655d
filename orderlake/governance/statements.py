"""Run user-supplied SQL against a table with role-based access control."""

import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderlake.functions.columns import quoted
from orderlake.governance.grants import DEFAULT_ROLES, Rights
from orderlake.sources.catalog import CatalogEntry
from orderlake.sources.tables import create_inline_table

# Logical plan leaf nodes that do not read stored data.
_DATA_FREE_LEAVES = {
    "OneRowRelation",
    "LocalRelation",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}

# Matches Java method calls and shell commands in a plan's JSON representation.
_CODE_EXECUTION_PATTERN = re.compile(
    r'"class":"[\w.]+\.(CallMethodViaReflection|ScriptTransformation)"'
)

# Supported catalog statements, keyed by the node name from Spark's parser.
_CATALOG_STATEMENTS = {
    "ShowTables": ("SHOW TABLES", "SHOW TABLES IN {database}"),
    "DescribeRelation": ("DESCRIBE {table}", "DESCRIBE {database}.{table}"),
    "ShowPartitions": ("SHOW PARTITIONS {table}", "SHOW PARTITIONS {database}.{table}"),
}

_COMMENT_PATTERN = r"--.*|/\*[\s\S]*?\*/"
_STRING_LITERAL_PATTERN = r"'(?:[^'\\]|\\.)*'" + r'|"(?:[^"\\]|\\.)*"'


class AccessDenied(PermissionError):
    """Raised when a role is not authorized to run a statement."""


def resolve_query_as_role(
    role: str,
    statement: str,
    table: CatalogEntry,
    roles: Sequence[Rights] = DEFAULT_ROLES,
) -> DataFrame:
    """Resolve a query with the table name bound to the role's restricted view of the table.

    The only supported commands are the basic forms of SHOW TABLES, DESCRIBE and SHOW PARTITIONS.
    """
    permissions = next(
        (permissions for permissions in roles if permissions.grantee == role), None
    )
    if permissions is None:
        raise AccessDenied(f"There is no role {role!r}.")
    query = _strip_database_prefix(statement.strip().rstrip(";"), table)
    parsed = table.spark._jsparkSession.sessionState().sqlParser().parsePlan(query)
    if parsed.nodeName() in _CATALOG_STATEMENTS:
        return _emulate_catalog_statement(parsed, table, permissions)
    if not permissions.grants:
        raise AccessDenied(f"The role {role!r} may not read {table.table}.")

    visible_df = permissions.view(table.read())
    view_name = f"visible_{uuid.uuid4().hex}"
    visible_df.createTempView(view_name)
    try:
        result_df = _resolve_query(query, table, f"TABLE {view_name}")
    except AnalysisException as error:
        # Retry against the full schema so errors unrelated to permissions are raised as is.
        _resolve_query(query, table, _build_placeholder_query(table.read().schema))
        hidden_columns = ", ".join(table.read().drop(*visible_df.columns).columns)
        raise AccessDenied(
            f"The role {role!r} may not read {hidden_columns}."
        ) from error
    finally:
        table.spark.catalog.dropTempView(view_name)

    # The same SQL can resolve differently each time, so validate the exact plan that will run.
    plan = result_df._jdf.queryExecution().analyzed()
    if _bypasses_view(view_name, plan):
        raise AccessDenied(
            f"Only the table {table.table} may be read, and only by that name."
        )
    if _CODE_EXECUTION_PATTERN.search(plan.toJSON()):
        raise AccessDenied("A query may not call Java methods or run scripts.")
    return result_df


def run_query_as_role(
    role: str,
    statement: str,
    table: CatalogEntry,
    result_path: str,
    roles: Sequence[Rights] = DEFAULT_ROLES,
) -> DataFrame:
    """Run a query as a role, write the result to a new directory, and return the stored rows."""
    result_df = resolve_query_as_role(role, statement, table, roles)
    result_df.write.parquet(result_path)
    stored_df = table.spark.read.schema(result_df.schema).parquet(result_path)
    # Spark reads the largest file first, but sorted output is written in file name order.
    has_multiple_files = len(stored_df.inputFiles()) > 1
    return (
        stored_df.orderBy("_metadata.file_name", "_metadata.row_index")
        if has_multiple_files
        else stored_df
    )


def _emulate_catalog_statement(
    parsed, table: CatalogEntry, permissions: Rights
) -> DataFrame:
    """Build a catalog statement's result from table metadata without executing the statement."""
    if not permissions.may_describe:
        raise AccessDenied(
            f"The role {permissions.grantee!r} may not look at the catalog."
        )
    parser = table.spark._jsparkSession.sessionState().sqlParser()
    node_name = parsed.nodeName()
    identifiers = {"table": quoted(table.table), "database": quoted(table.database)}
    allowed_plans = (
        parser.parsePlan(template.format(**identifiers))
        for template in _CATALOG_STATEMENTS[node_name]
    )
    if _normalize_plan(parsed) not in map(_normalize_plan, allowed_plans):
        raise AccessDenied(
            f"Only plain questions about the table {table.table} are answered."
        )

    if node_name == "ShowTables":
        return create_inline_table(
            table.spark, [{"table_name": table.table}], "table_name string"
        )
    if node_name == "ShowPartitions":
        if not all(map(permissions.shows, table.partition_columns())):
            raise AccessDenied(
                f"The role {permissions.grantee!r} may not see the partition columns."
            )
        return table.show_partitions()
    visible_columns = [
        (name, data_type)
        for name, data_type in table.read().dtypes
        if permissions.shows(name)
    ]
    if not visible_columns:
        raise AccessDenied(f"The role {permissions.grantee!r} may not see any column.")
    rows = (
        {"column_name": name, "data_type": data_type}
        for name, data_type in visible_columns
    )
    return create_inline_table(
        table.spark, rows, "column_name string, data_type string"
    )


def _normalize_plan(parsed) -> str:
    """Return a parsed plan as a lowercase string with expression IDs removed."""
    return re.sub(r"#\d+", "", parsed.toString()).lower()


def _resolve_query(query: str, table: CatalogEntry, source_sql: str) -> DataFrame:
    """Resolve the query with ``source_sql`` as a CTE that shadows the table name.

    Wrapping the query in parentheses rules out commands, which are not valid there.
    """
    return table.spark.sql(
        f"WITH {quoted(table.table)} AS ({source_sql}) (\n{query}\n)"
    )


def _strip_database_prefix(query: str, table: CatalogEntry) -> str:
    """Rewrite ``database.table`` as ``table`` outside string literals and comments.

    Any qualified reference this misses is rejected later.
    """
    prefix = (
        rf"(?<![\w.`])`?{re.escape(table.database)}`?\.(?=`?{re.escape(table.table)}\b)"
    )
    return re.sub(
        f"({_COMMENT_PATTERN}|{_STRING_LITERAL_PATTERN})|{prefix}",
        r"\1",
        query,
        flags=re.IGNORECASE,
    )


def _build_placeholder_query(schema: StructType) -> str:
    return (
        f"SELECT inline(CAST(array() AS array<struct<{schema.toNullable().toDDL()}>>))"
    )


def _bypasses_view(view_name: str, plan) -> bool:
    """Check whether the plan or any subquery reads stored data without going through the view."""
    if plan.nodeName() == "View" and plan.desc().identifier().table() == view_name:
        return False
    children = _scala_seq_to_list(plan.children())
    if not children and plan.nodeName() not in _DATA_FREE_LEAVES:
        return True
    return any(
        _bypasses_view(view_name, subplan)
        for subplan in children + _scala_seq_to_list(plan.subqueries())
    )


def _scala_seq_to_list(scala_sequence) -> list:
    return [scala_sequence.apply(index) for index in range(scala_sequence.size())]
