"""Catalog-driven masking, role views and the masked CSV export."""

from __future__ import annotations

import hashlib

import pytest

from finlake.operators import masking
from finlake.plans import masking as plans
from finlake.sources.sinks import write_csv
from finlake.sources.tables import read_csv_text


def catalog(spark):
    # A catalog entry made up for the test; the addresses are not real principals.
    return spark.createDataFrame(
        [
            (
                "people",
                "people",
                "people_masked",
                [("name", "string", "", None), ("email", "string", "", ["PII"]),
                 ("phone", "string", "", ["contact", "PII"]), ("nick", "string", "", ["pii"])],
                [("unmasked", "", ["admin@x.test", "both@x.test"]), ("masked", "", ["analyst@x.test", "both@x.test"])],
            ),
            ("bare", "people", "bare_out", [("email", "string", "", ["PII"])], None),
        ],
        "dataset_name string, source string, destination string, "
        "fields array<struct<name:string,type:string,description:string,tags:array<string>>>, "
        "permissions array<struct<role:string,description:string,iam:array<string>>>",
    )


def people(spark):
    # Made-up people for the test, including awkward text.
    return spark.createDataFrame(
        [("Ana, \"Jr\"", "user1.surname1@test.com", "007", "x"), ("  Zoë\t", "", None, "y"), ("B", "NA", "555", None)],
        "name string, email string, phone string, nick string",
    )


def sha(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_tags_are_case_sensitive_and_digests_match(spark):
    entry = masking.catalog_entry(catalog(spark), "people")
    assert entry.tagged() == ["email", "phone"]
    out = masking.mask_tagged(people(spark), entry).collect()
    assert out[0].email == "b7354afe1e1d087c46745c66b513abdb2d44fa970580136a2efb08feb6909c49"
    assert out[0].phone == sha("007") and out[1].email == sha("") and out[2].email == sha("NA")
    assert out[1].phone is None and out[0].name == 'Ana, "Jr"' and out[0].nick == "x"


def test_role_views(spark):
    entry = masking.catalog_entry(catalog(spark), "people")
    assert masking.view_for(people(spark), entry, "admin@x.test").first().email == "user1.surname1@test.com"
    assert masking.view_for(people(spark), entry, "both@x.test").first().phone == sha("007")
    with pytest.raises(masking.CatalogError):
        masking.view_for(people(spark), entry, "nobody@x.test")
    bare = masking.catalog_entry(catalog(spark), "bare")
    with pytest.raises(masking.CatalogError):
        masking.view_for(people(spark), bare, "admin@x.test")


def test_missing_tagged_column_fails_before_work(spark):
    with pytest.raises(masking.CatalogError):
        masking.mask_columns(people(spark), ["email", "nickname"])


def test_role_members(spark):
    got = {(r.dataset_name, r.principal): (r.access, r.inBoth, r.roles)
           for r in masking.catalog_role_members(catalog(spark)).collect()}
    assert got[("people", "both@x.test")] == ("masked", True, 2)
    assert got[("people", "admin@x.test")] == ("clear", False, 1)
    assert not [k for k in got if k[0] == "bare"]


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    path = str(tmp_path / "out")
    write_csv(people(spark), path)
    back = sorted(tuple(r) for r in read_csv_text(spark, path).collect())
    # CSV has one empty cell for both NULL and empty text, so empty text may come back NULL.
    want = sorted(tuple(None if v == "" else v for v in r) for r in people(spark).collect())
    assert back == want


def test_catalog_validation_on_tables(spark, data_dir):
    got = {(r.dataset_name, r.field_name, r.problem)
           for r in plans.catalog_validation(spark, f"{data_dir}/sf0.001").collect()}
    assert got == {("players_legacy", "nickname", "missing_column"), ("loan_payments", None, "no_permissions")}


def test_role_view_principals(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    clear = plans.role_view(spark, root, "platform-admins@iam.test")
    masked = plans.role_view(spark, root, "auditors@iam.test")
    assert clear.count() == masked.count()
    assert masked.where("email is not null and length(email) != 64").count() == 0
    with pytest.raises(masking.CatalogError):
        plans.role_view(spark, root, "nobody@iam.test")


def test_masked_dataset_job_fails_before_writing_for_missing_column(spark, data_dir, tmp_path):
    with pytest.raises(masking.CatalogError):
        plans.mask_dataset(spark, f"{data_dir}/sf0.001", "players_legacy", str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_contact_data_is_recognised_by_its_form(spark):
    # Made-up contact data.
    values = [" a@b.c ", "a@b", "a@.c", "a@b.", "@b.c", "a@b@c.d", "a b@c.d", "a@x.b.c", "+49 (30) 123-4567", "12345678", "1234567890123456", "", "  ", None]
    df = spark.createDataFrame([(v, 1, None) for v in values], "`odd.name` string, n int, empty string")
    got = {r.column_name: tuple(r)[1:] for r in masking.contact_counts(df).collect()}
    assert got == {"odd.name": (11, 2, 1), "empty": (0, 0, 0)}
    assert masking.contact_counts(df.select("n")).count() == 0


def test_erasing_again_changes_nothing(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    first, log = plans.erase_inactive_players(spark, root, f"file://{tmp_path}/one")
    links = tmp_path / "again"
    links.mkdir()
    for name in ("player_transactions", "data_catalog"):
        (links / f"{name}.parquet").symlink_to(f"{root}/{name}.parquet")
    (links / "players.parquet").symlink_to(tmp_path / "one" / "players")
    second, again = plans.erase_inactive_players(spark, str(links), f"file://{tmp_path}/two")
    rows = [sorted(map(repr, spark.read.parquet(p).collect())) for p in (first, second, log, again)]
    assert rows[0] == rows[1] and rows[2] == rows[3] and rows[2]
