"""Pattern containment against enumeration, and redundant statements against a comparison of all pairs."""

import itertools
import os
import random
import re
from collections import defaultdict

from grantscope.operators.patterns import all_covered, covers
from grantscope.operators.redundancy import _by_service, redundant_statements
from grantscope.plans import policies

FIELDS = ["account_id", "attached_to", "policy_name", "version_id", "statement_pos"]
TEXTS = ["".join(t) for n in range(7) for t in itertools.product("ab#", repeat=n)]


def test_covers_matches_enumeration():
    draw = random.Random(3)

    def matched(pattern):
        regex = re.compile("".join({"*": ".*", "?": "."}.get(c, c) for c in pattern))
        return {t for t in TEXTS if regex.fullmatch(t)}

    for _ in range(1500):
        wide, narrow = ("".join(draw.choices("ab?**", k=draw.randint(0, 4))) for _ in range(2))
        assert covers(wide, narrow) == (matched(narrow) <= matched(wide)), (wide, narrow)


def _expected(rows):
    """Marks statements by comparing every pair of one principal's."""
    groups, out = defaultdict(list), {}
    for r in rows:
        if r.policy_kind == "identity" and r.is_default_version and r.effect == "Allow" and r.actions and r.resources:
            groups[r.account_id, r.attached_to].append(r)
    for own in groups.values():
        own.sort(key=lambda r: (r.policy_name, r.version_id is not None, r.version_id or "", r.statement_pos))

        def over(a, b):
            lower = [[x.lower() for x in r.actions] for r in (a, b)]
            return a is not b and not a.has_condition and all_covered(*lower) and all_covered(a.resources, b.resources)

        for i, b in enumerate(own):
            above = [j for j, a in enumerate(own) if over(a, b)]
            if any(not over(b, own[j]) or j < i for j in above):
                out[tuple(b[f] for f in FIELDS)] = {(own[j].policy_name, own[j].statement_pos) for j in above}
    return out


def _check(found, expected):
    kept = {tuple(r[f] for f in FIELDS) for r in found}
    assert kept == set(expected) and len(found) == len(kept)
    for r in found:
        assert (r.covering_policy, r.covering_pos) in expected[tuple(r[f] for f in FIELDS)]
        assert (r.account_id, r.attached_to, r.covering_policy, r.covering_pos) not in {(k[0], k[1], k[2], k[4]) for k in kept}


def test_redundant_statements_of_the_samples(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        root = os.path.join(data_dir, folder)
        _check(policies.redundant_policy_statements(spark, root).collect(), _expected(policies.statements(spark, root).collect()))


def test_statements_that_cover_each_other(spark):
    draw = random.Random(4)
    actions = ["s3:*", "S3:Get*", "s3:GetObject", "*", "s3:*Object", "s3:?etObject", "ec2:*"]
    resources = ["*", "arn:aws:s3:::a/*", "arn:aws:s3:::a/b", "arn:aws:s3:::A/*"]
    rows = [
        ("1", f"role{draw.randrange(12)}", "Role", "identity", f"p{k % 7}", draw.choice([None, "v1"]), True, k, None, "Allow",
         draw.choices(actions, k=draw.randint(0, 2)), [], draw.choices(resources, k=draw.randint(1, 2)), [], [], [], draw.random() < 0.2)
        for k in range(150)
    ]
    schema = ("account_id string, attached_to string, attached_type string, policy_kind string, policy_name string, version_id string, "
              "is_default_version boolean, statement_pos bigint, sid string, effect string, actions array<string>, not_actions array<string>, "
              "resources array<string>, principal_aws array<string>, principal_service array<string>, principal_federated array<string>, has_condition boolean")
    statements = spark.createDataFrame(rows, schema)
    expected = _expected(statements.collect())
    assert len(expected) > 20
    _check(redundant_statements(statements).collect(), expected)


def test_long_action_names_do_not_multiply_statements(spark):
    actions = "array('ec2:describeinstanceattribute', 'ec2:*')"
    kinds = spark.range(1).selectExpr("'1' account_id", "'role' attached_to", "'k' kind", f"{actions} actions", "array('*') resources")
    assert sorted(r.service for r in _by_service(kinds).collect()) == ["", "e", "ec2:"]
