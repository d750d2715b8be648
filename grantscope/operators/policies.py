"""Policy documents: statements, granted services, external access and trust graphs.

Documents are JSON text. They are parsed with ``from_json`` against string-typed fields,
which keeps a nested array or object as its JSON text; a second ``from_json`` then tells a
list from a single value. This normalises every string-or-list member (Action, Resource,
Principal.AWS ...) to an array without any Python code.

The analyses are syntactic: Deny statements and conditions are not reasoned about, so
granted services and findings can over-report, never under-report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from grantscope import config
from grantscope.functions.columns import is_role_or_user_arn, named_account, namespace_of_action

STATEMENT_FIELDS = (
    "Sid string, Effect string, Action string, NotAction string, Resource string, "
    "Principal string, Condition string"
)
PRINCIPAL_FIELDS = "AWS string, Service string, Federated string"

DOCUMENT_COLUMNS = [
    "account_id", "attached_to", "attached_type", "policy_kind", "policy_name", "version_id",
    "is_default_version",
]

STATEMENT_COLUMNS = DOCUMENT_COLUMNS + [
    "statement_pos", "sid", "effect", "actions", "not_actions", "resources",
    "principal_aws", "principal_service", "principal_federated", "has_condition",
]

STATEMENT_KEY = ["account_id", "attached_to", "policy_kind", "policy_name", "statement_pos"]


def _empty() -> Column:
    return F.array().cast(ArrayType(StringType()))


def as_array(text: Column) -> Column:
    """A JSON member held as text: a list stays a list, a single value becomes [value], absent []."""
    parsed = F.from_json(text, ArrayType(StringType()))
    return F.when(text.isNull(), _empty()).when(parsed.isNotNull(), parsed).otherwise(F.array(text))


def _statement_texts(document: Column) -> Column:
    """The Statement member as an array of JSON texts, or null when the document is no policy.

    The document is parsed as the one element of a list, so that text after its closing brace
    makes it invalid; names and texts must be in double quotes.
    """
    strict = {"allowSingleQuotes": "false"}
    alone = F.json_array_length(F.concat(F.lit("["), document, F.lit("]"))) == 1
    top = F.when(alone, F.from_json(document, "Statement string", strict))
    quoted = F.regexp_like(document, F.lit(r'"Statement"\s*:\s*"'))  # a text that may hold JSON
    text = F.when(~quoted, F.trim(top["Statement"]))
    elements = (
        F.when(text.startswith("{"), F.array(text))
        .when(text.startswith("["), F.from_json(text, ArrayType(StringType())))
    )
    is_object = F.json_object_keys(document).isNotNull()
    all_objects = F.forall(elements, lambda e: F.json_object_keys(e).isNotNull())
    valid = is_object & (F.size(elements) > 0) & all_objects
    return F.when(F.coalesce(valid, F.lit(False)), elements)


def parse_documents(policy_documents: DataFrame, distinct: bool = True) -> DataFrame:
    """Policy rows with ``statement_texts``: null marks a document that is not a valid policy.

    Repeated rows are removed first, which shuffles the document texts. Jobs whose result is a
    set pass ``distinct=False``, since repeats change nothing there.
    """
    rows = policy_documents.dropDuplicates() if distinct else policy_documents
    return rows.withColumn(
        "statement_texts", _statement_texts(F.col("document"))
    )


def invalid_policy_documents(parsed: DataFrame) -> DataFrame:
    """Documents that are not JSON objects with a non-empty Statement of objects, for quarantine."""
    return parsed.filter(F.col("statement_texts").isNull()).select(
        "account_id", "attached_to", "policy_kind", "policy_name", "version_id", "document"
    )


def policy_statements(parsed: DataFrame) -> DataFrame:
    """One row per statement of every valid document, string-or-list members as arrays."""
    exploded = parsed.filter(F.col("statement_texts").isNotNull()).select(
        *DOCUMENT_COLUMNS, F.posexplode("statement_texts").alias("statement_pos", "stmt_text")
    )
    stmt = F.from_json(F.col("stmt_text"), STATEMENT_FIELDS)
    with_stmt = exploded.withColumn("s", stmt)
    principal_text = F.col("s.Principal")
    principal = F.from_json(principal_text, PRINCIPAL_FIELDS)
    is_star = F.coalesce(principal_text == F.lit("*"), F.lit(False))
    return with_stmt.select(
        *DOCUMENT_COLUMNS,
        F.col("statement_pos").cast("bigint").alias("statement_pos"),
        F.col("s.Sid").alias("sid"),
        F.col("s.Effect").alias("effect"),
        as_array(F.col("s.Action")).alias("actions"),
        as_array(F.col("s.NotAction")).alias("not_actions"),
        as_array(F.col("s.Resource")).alias("resources"),
        F.when(is_star, F.array(F.lit("*"))).otherwise(as_array(principal["AWS"])).alias("principal_aws"),
        F.when(is_star, _empty()).otherwise(as_array(principal["Service"])).alias("principal_service"),
        F.when(is_star, _empty()).otherwise(as_array(principal["Federated"])).alias("principal_federated"),
        F.col("s.Condition").isNotNull().alias("has_condition"),
    )


def allow_default(statements: DataFrame, kinds: list[str]) -> DataFrame:
    """Allowing statements of the policies in force, of the given kinds."""
    return statements.filter(
        F.col("policy_kind").isin(kinds)
        & F.col("is_default_version")
        & (F.col("effect") == F.lit("Allow"))
    )


def identity_allow(statements: DataFrame) -> DataFrame:
    """What roles and users are allowed by their own policies."""
    return allow_default(statements, ["identity"]).filter(F.col("attached_type").isin("Role", "User"))


def granted_services(statements: DataFrame) -> DataFrame:
    """Distinct service namespaces each role or user is allowed by its default identity policies."""
    actions = identity_allow(statements).select(
        "account_id", F.col("attached_to").alias("entity_arn"), F.explode("actions").alias("action")
    )
    return actions.select(
        "account_id", "entity_arn", namespace_of_action(F.col("action")).alias("service_namespace")
    ).distinct()


def principal_grants(statements: DataFrame) -> DataFrame:
    """Every AWS principal named by an allowing trust or resource statement, once per statement."""
    elements = allow_default(statements, ["trust", "resource"]).select(
        *STATEMENT_KEY, F.explode("principal_aws").alias("principal_aws")
    )
    public = F.col("principal_aws") == F.lit("*")
    return elements.dropDuplicates(STATEMENT_KEY + ["principal_aws"]).select(
        *STATEMENT_KEY,
        "principal_aws",
        F.when(public, F.lit(None).cast("string")).otherwise(named_account(F.col("principal_aws"))).alias(
            "external_account"
        ),
        public.alias("is_public"),
    )


def external_access_findings(statements: DataFrame, accounts: DataFrame, scope: str = "ACCOUNT") -> DataFrame:
    """Grants to everyone or to another account; with scope ORGANIZATION, member accounts are not external."""
    grants = principal_grants(statements)
    external = grants.filter(
        F.col("is_public")
        | (F.col("external_account").isNotNull() & (F.col("external_account") != F.col("account_id")))
    )
    if scope == "ORGANIZATION":
        members = accounts.select(F.col("account_id").alias("external_account")).distinct()
        external = external.join(members, "external_account", "left_anti")
    elif scope != "ACCOUNT":
        raise ValueError(f"scope must be ACCOUNT or ORGANIZATION, not {scope!r}")
    return external.select(*STATEMENT_KEY, "principal_aws", "external_account", "is_public")


def archive_status(grants: DataFrame) -> DataFrame:
    """ARCHIVED when the grant is not public and names the policy's own account; else ACTIVE."""
    same_account = F.col("principal_aws").contains(F.col("account_id"))
    return grants.withColumn(
        "status",
        F.when(~F.col("is_public") & F.coalesce(same_account, F.lit(False)), F.lit("ARCHIVED")).otherwise(
            F.lit("ACTIVE")
        ),
    )


def archive_findings(statements: DataFrame) -> DataFrame:
    """The archive rule applied to every AWS principal of trust and resource grants."""
    return archive_status(principal_grants(statements))


def public_resource_policies(statements: DataFrame) -> DataFrame:
    """Resources whose default policy lets anyone in without a condition."""
    open_stmts = allow_default(statements, ["resource"]).filter(
        ~F.col("has_condition") & F.array_contains("principal_aws", "*")
    )
    return open_stmts.groupBy("account_id", "attached_to").agg(
        F.count(F.lit(1)).cast("bigint").alias("public_statements"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("actions")))).alias("actions"),
    )


def admin_equivalent_principals(statements: DataFrame) -> DataFrame:
    """Roles and users allowed every action on every resource without a condition."""
    admin = identity_allow(statements).filter(
        ~F.col("has_condition")
        & (F.array_contains("actions", "*") | F.array_contains("actions", "*:*"))
        & F.array_contains("resources", "*")
    )
    return admin.groupBy("account_id", F.col("attached_to").alias("entity_arn"), "attached_type").agg(
        F.array_sort(F.collect_set("policy_name")).alias("policy_names")
    )


def trust_edges(statements: DataFrame) -> DataFrame:
    """Who may assume which role: (source_arn, target_arn) from allowing default trust statements."""
    return (
        allow_default(statements, ["trust"])
        .select(F.explode("principal_aws").alias("source_arn"), F.col("attached_to").alias("target_arn"))
        .filter(is_role_or_user_arn(F.col("source_arn")))
        .distinct()
    )


def account_links(statements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Undirected links between two member accounts through trust or resource grants."""
    members = accounts.select("account_id").distinct()
    elements = allow_default(statements, ["trust", "resource"]).select(
        "account_id", F.explode("principal_aws").alias("principal_aws")
    )
    named = elements.select("account_id", named_account(F.col("principal_aws")).alias("other"))
    links = (
        named.filter(F.col("other").isNotNull() & (F.col("other") != F.col("account_id")))
        .join(members, "account_id", "left_semi")
        .join(members.select(F.col("account_id").alias("other")), "other", "left_semi")
        .select(F.col("account_id").alias("a"), F.col("other").alias("b"))
    )
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def removable_policy_services(policy_documents: DataFrame, usage: DataFrame) -> DataFrame:
    """Services that each identity policy can lose without taking away access still in use.

    A managed policy is one policy for all principals it is attached to. ``usage`` has per
    audited principal (account_id, entity_arn) ``is_known``, whether its report could be read,
    and ``used``, the namespaces it uses. A policy with a principal of unknown use, or one
    that used a service without a namespace, keeps everything.
    """
    policy = ["account_id", "policy_id"]
    own_name = F.concat_ws("#", "attached_to", "policy_name")
    documents = policy_documents.filter(
        (F.col("policy_kind") == "identity") & F.col("attached_type").isin("Role", "User") & F.col("is_default_version")
    ).withColumn("policy_id", F.coalesce("policy_arn", own_name))
    attached = (
        documents.select(*policy, F.col("attached_to").alias("entity_arn")).distinct()
        .join(usage, ["account_id", "entity_arn"], "left")
    )
    keeps_all = ~F.coalesce("is_known", F.lit(False)) | F.coalesce(
        F.array_contains("used", config.UNKNOWN_SERVICE_NAMESPACE), F.lit(False)
    )
    open_to_change = attached.groupBy(*policy).agg(
        F.count(F.lit(1)).cast("bigint").alias("principals"), F.max(keeps_all).alias("keeps_all")
    ).filter(~F.col("keeps_all"))
    in_use = attached.select(*policy, F.explode("used").alias("service_namespace")).distinct()
    # Statements carry the policy's id in place of its name.
    allowed = identity_allow(
        policy_statements(parse_documents(documents.withColumn("policy_name", F.col("policy_id")), distinct=False))
    ).select("account_id", F.col("policy_name").alias("policy_id"), F.explode("actions").alias("action"))
    services = (
        allowed.withColumn("service_namespace", namespace_of_action(F.col("action")))
        .filter(F.col("service_namespace") != "*")
        .groupBy(*policy, "service_namespace")
        .agg(F.array_sort(F.collect_set("action")).alias("actions"))
    )
    return (
        services.join(in_use, [*policy, "service_namespace"], "left_anti")
        .join(open_to_change, policy)
        .select(*policy, "service_namespace", "principals", "actions")
    )
