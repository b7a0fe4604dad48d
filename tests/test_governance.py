"""Role policy: who sees what, masks, grants and the policy matrix."""

from __future__ import annotations

import pytest

from custos.operators.governance import Policy, free_text_leaks, governed_view, granted_columns, policy_check
from custos.operators.standardize import standardize
from custos.plans.jobs import read_policy, review_policy_matrix
from custos.schema import STORED_COLUMNS
from rows import raw_frame, raw_row


@pytest.fixture(scope="module")
def policy(spark, small_dir) -> Policy:
    return read_policy(spark, small_dir)


@pytest.fixture(scope="module")
def stored(spark):
    rows = [raw_row(), raw_row(review_id="r2", ip="2001:db8::ff", email=None, name=None)]
    return standardize(raw_frame(spark, rows)).select(*STORED_COLUMNS)


def test_legal_sees_clear_values(spark, policy, stored):
    assert governed_view(stored, policy, "legal").collect() == stored.collect()


@pytest.mark.parametrize("role", ["analytics", "data_engineering", "data_science", "marketing"])
def test_other_roles_see_masks(spark, policy, stored, role):
    rows = {r["review_id"]: r for r in governed_view(stored, policy, role).collect()}
    assert rows["r1"]["reviewer_name"] == "[REDACTED]"
    assert rows["r1"]["business_name"] == "[REDACTED]"
    assert rows["r1"]["review_ip_address"] == "10.0.0.***"
    assert len(rows["r1"]["email_address"]) == 64
    assert rows["r2"]["reviewer_name"] == "[REDACTED]"
    assert rows["r2"]["review_ip_address"] == "[REDACTED]"
    assert rows["r2"]["email_address"] is None
    assert rows["r1"]["review_content"] == "Great service"


@pytest.mark.parametrize("role", ["analyst", "Legal", " legal", "", None])
def test_unknown_role_is_rejected(spark, policy, stored, role):
    with pytest.raises(ValueError):
        governed_view(stored, policy, role)


def test_no_column_is_added(spark, policy, stored):
    narrow = stored.select("review_id", "email_address")
    assert governed_view(narrow, policy, "analytics").columns == ["review_id", "email_address"]


def test_column_names_match_case_insensitively(spark, policy, stored):
    upper = stored.select(stored["email_address"].alias("EMAIL_ADDRESS"))
    assert len(governed_view(upper, policy, "analytics").first()[0]) == 64


def test_granted_columns_for_marketing(spark, policy, stored):
    assert granted_columns(stored, policy, "marketing").columns == [
        "reviewer_name", "review_title", "review_rating", "review_content",
        "review_ip_address", "business_name", "email_address",
    ]


def test_policy_matrix(spark, small_dir):
    cells = {(r["role"], r["column_name"]): r["shown"] for r in review_policy_matrix(spark, small_dir).collect()}
    assert cells[("legal", "email_address")] == "clear"
    assert cells[("analytics", "email_address")] == "masked"
    assert cells[("marketing", "review_id")] == "hidden"
    assert cells[("data_engineering", "last_updated")] == "clear"


def test_conformed_rows_declare_a_non_null_key(spark):
    from custos.operators.standardize import conform_schema

    df = conform_schema(standardize(raw_frame(spark, [raw_row(), raw_row(review_id=None)])))
    assert df.columns == list(STORED_COLUMNS)
    assert [f.nullable for f in df.schema.fields][:2] == [False, True]
    assert df.count() == 1


def test_policy_check_finds_personal_tags_without_a_known_mask(spark):
    tags = spark.createDataFrame(
        [("a", "pii.email"), ("b", "pii.phone"), ("c", "pii.name"), ("d", "public.text"), ("e", None), ("f", "PII.phone")],
        "column_name string, tag string",
    )
    masks = spark.createDataFrame([("pii.email", "hash_sha256"), ("pii.name", "blur")], "tag string, mask string")
    got = {r["column_name"]: (r["mask"], r["valid"]) for r in policy_check(tags, masks).collect()}
    assert got == {
        "a": ("hash_sha256", True), "b": (None, False), "c": ("blur", False), "d": (None, True), "e": (None, True), "f": (None, True),
    }


def test_leaks_in_public_text(spark, policy):
    # Names and addresses made up for the test.
    rows = [
        raw_row("whole", name=" ÅSA Berg ", title="thanks, åsa berg!", content="fine", ip="10.0.0.1", email="x@example.com"),
        raw_row("longer", name="Ana", title="Banana", content="at 10.0.0.12", ip="10.0.0.1", email=None),
        raw_row("odd", name="a.b\\E(c", title="axb", content="says a.b\\e(c here", business_name=""),
        raw_row("none", name=None, title=None, content=None),
    ]
    typed = standardize(raw_frame(spark, rows)).select(*STORED_COLUMNS)
    got = {tuple(r) for r in free_text_leaks(typed, policy).collect()}
    assert got == {("whole", "review_title", "reviewer_name"), ("odd", "review_content", "reviewer_name")}
