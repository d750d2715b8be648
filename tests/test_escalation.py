"""Chains of role assumptions equal those of a plain search over every pair of principal and role."""

import os
import random
from fnmatch import fnmatchcase

import pytest
from grantscope.operators.policies import external_access_findings
from grantscope.plans import policies


def assumable(statements):
    """Per role, the principals that can assume it, found by trying each pair."""
    allowed = [s for s in statements if s.is_default_version and s.effect == "Allow"]
    grants = {}
    for s in allowed:
        if s.policy_kind == "identity" and s.attached_type in ("Role", "User"):
            if any(fnmatchcase("sts:assumerole", action.lower()) for action in s.actions):
                grants.setdefault(s.attached_to, set()).update(s.resources)
    callers = {}
    for s in allowed:
        if s.policy_kind == "trust":
            trusted = set(s.principal_aws)
            for arn, resources in grants.items():
                account = arn.split(":")[4]
                whole = trusted & {"*", account, f"arn:aws:iam::{account}:root"}
                if whole and any(fnmatchcase(s.attached_to, pattern) for pattern in resources):
                    callers.setdefault(s.attached_to, set()).add(arn)
            callers.setdefault(s.attached_to, set()).update(p for p in trusted if ":role/" in p or ":user/" in p)
    return callers


def shortest(callers, admins):
    """{principal: (hops, admin role)} by breadth-first search from each administrator role."""
    found = {}
    for admin in sorted(arn for arn, kind in admins.items() if kind == "Role"):
        level, seen, hops = {admin}, {admin}, 0
        while level:
            hops += 1
            level = {p for role in level for p in callers.get(role, ())} - seen
            seen |= level
            for principal in level - admins.keys():
                found[principal] = min(found.get(principal, (hops, admin)), (hops, admin))
    return found


def check(rows, statements, admins):
    callers = assumable(statements)
    assert {r.principal_arn: (r.hops, r.admin_arn) for r in rows} == shortest(callers, admins)
    for r in rows:
        assert (r.path[0], r.path[-1], len(r.path)) == (r.principal_arn, r.admin_arn, r.hops + 1)
        assert all(caller in callers[role] for caller, role in zip(r.path, r.path[1:]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_policies(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    admins = {r.entity_arn: r.attached_type for r in policies.admin_equivalent_principals(spark, root).collect()}
    rows = policies.admin_escalation_paths(spark, root).collect()
    check(rows, policies.statements(spark, root).collect(), admins)


def arn(name, account="111111111111"):
    return f"arn:aws:iam::{account}:{name}"


def statement(attached_to, kind, actions=(), resources=(), trusts=()):
    return (attached_to.split(":")[4], attached_to, "User" if ":user/" in attached_to else "Role", kind, "p", True, 0,
            "Allow", list(actions), list(resources), list(trusts), False)


def reach(callers, starts, without=None):
    """Steps to every role that can be held after starting with ``starts``."""
    assumes = {}
    for role, sources in callers.items():
        for source in sources:
            assumes.setdefault(source, set()).add(role)
    found, level, hops = {}, set(starts) - {without}, 0
    while level:
        found |= dict.fromkeys(level, hops)
        hops += 1
        level = {r for p in level for r in assumes.get(p, ())} - found.keys() - {without}
    return found


def check_choke_points(rows, principals, callers, admins):
    """Takes every role away in turn and looks who can't reach an administrator role any more."""
    ends = {arn for arn, kind in admins.items() if kind == "Role"}
    expected = {}
    for role in callers:
        stopped = [p for p in principals if p != role and not (reach(callers, [p], role).keys() & ends)]
        if stopped:
            expected[role] = (len(stopped), role in ends)
    assert {r.role_arn: (r.principals, r.is_admin) for r in rows} == expected
    return expected


def check_outsiders(rows, findings, callers, admins):
    expected = {}
    for outsider in {"*" if f.is_public else f.external_account for f in findings if f.policy_kind == "trust"}:
        entries = {f.attached_to for f in findings if f.policy_kind == "trust" and outsider == ("*" if f.is_public else f.external_account)}
        held = reach(callers, entries)
        top = sorted(held.keys() & admins.keys())
        expected[outsider] = (len(entries), len(held), top, min((held[r] + 1 for r in top), default=None))
    assert {r.outsider: tuple(r)[1:] for r in rows} == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_choke_points_and_outsiders_of_the_samples(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    admins = {r.entity_arn: r.attached_type for r in policies.admin_equivalent_principals(spark, root).collect()}
    callers = assumable(policies.statements(spark, root).collect())
    check_choke_points(policies.trust_choke_points(spark, root).collect(), shortest(callers, admins), callers, admins)
    findings = policies.external_access_findings(spark, root, "ORGANIZATION").collect()
    check_outsiders(policies.outside_attack_paths(spark, root).collect(), findings, callers, admins)
