"""The reply readers agree row by row with plain-Python readers of the same payloads."""

import pyarrow.parquet as pq
import pytest

import brute
from compare import diff, norm
from conftest import data_dir
from flipline import jobs

READERS = {
    "ingest_search_json": brute.search_json,
    "ingest_lookup": brute.lookups,
    "ingest_search_xml": brute.search_xml,
    "classify_responses": brute.classify,
    "ingest_matches": brute.matches,
    "ingest_competitive_prices": brute.competitive_prices,
    "ingest_offers": brute.offers,
    "ingest_supply": brute.supply,
    "flatten_taxonomy": brute.taxonomy_leaves,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", sorted(READERS))
def test_reader_matches_plain_python(spark, job, scale):
    tables = data_dir(scale)
    responses = pq.read_table(f"{tables}/responses.parquet").to_pylist()
    got = sorted((tuple(norm(v) for v in r) for r in getattr(jobs, job)(spark, tables).collect()), key=repr)
    want = sorted((tuple(norm(v) for v in r) for r in READERS[job](responses)), key=repr)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_crawl_status_matches_plain_python(spark, scale):
    import datetime as dt
    tables = data_dir(scale)
    responses = pq.read_table(f"{tables}/responses.parquet").to_pylist()
    taxonomy = pq.read_table(f"{tables}/taxonomy.parquet").to_pylist()
    got = sorted((tuple(norm(v) for v in r) for r in jobs.crawl_status(spark, tables).collect()), key=repr)
    want = sorted((tuple(norm(v) for v in r)
                   for r in brute.crawl_status(responses, taxonomy, dt.datetime(2024, 6, 1))), key=repr)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_requests_match_plain_python(spark, scale):
    tables = data_dir(scale)
    responses = pq.read_table(f"{tables}/responses.parquet").to_pylist()
    got = sorted((tuple(r) for r in jobs.page_requests(spark, tables).collect()), key=repr)
    assert got == sorted(brute.page_starts(responses), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_match_stage_matches_plain_python(spark, scale):
    tables = data_dir(scale)

    def read(name):
        return pq.read_table(f"{tables}/{name}.parquet").to_pylist()

    want = brute.matched_products(read("responses"), read("source_catalog"), read("listings"))
    got = sorted((tuple(norm(v) for v in r) for r in jobs.match_listings(spark, tables).collect()), key=repr)
    want = sorted((tuple(norm(v) for v in r) for r in want), key=repr)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, restate, inputs", [
    ("refresh_prices", brute.refreshed_prices, ("responses", "listings")),
    ("refresh_fees", brute.refreshed_fees, ("fee_results", "listings")),
    ("refresh_supply", brute.refreshed_supply, ("responses", "skus")),
])
def test_stage_matches_plain_python(spark, scale, job, restate, inputs):
    tables = data_dir(scale)
    args = [pq.read_table(f"{tables}/{name}.parquet").to_pylist() for name in inputs]
    got = sorted((tuple(norm(v) for v in r) for r in getattr(jobs, job)(spark, tables).collect()), key=repr)
    want = sorted((tuple(norm(v) for v in r) for r in restate(*args)), key=repr)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_crawl_matches_plain_python(spark, scale):
    tables = data_dir(scale)

    def read(name):
        return pq.read_table(f"{tables}/{name}.parquet").to_pylist()

    want = brute.crawled_catalog(read("responses"), read("source_catalog"), read("taxonomy"))
    got = sorted((tuple(norm(v) for v in r) for r in jobs.crawl_catalog(spark, tables).collect()), key=repr)
    want = sorted((tuple(norm(v) for v in r) for r in want), key=repr)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, restate, inputs", [
    ("load_expiry_lots", brute.expiry_lots, ("sheet_edits", "purchases")),
    ("apply_packing", brute.packing, ("sheet_edits", "purchases", "skus")),
])
def test_sheet_edits_match_plain_python(spark, scale, job, restate, inputs):
    tables = data_dir(scale)
    args = [pq.read_table(f"{tables}/{name}.parquet").to_pylist() for name in inputs]
    got = sorted((tuple(norm(v) for v in r) for r in getattr(jobs, job)(spark, tables).collect()), key=repr)
    want = sorted((tuple(norm(v) for v in r) for r in restate(*args)), key=repr)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, restate", [
    ("read_tsv_report", brute.tsv_rows),
    ("ingest_report_metadata", brute.report_metadata),
    ("resolve_reports", brute.resolved_reports),
    ("rank_slots", brute.price_and_match_ranks),
])
def test_report_and_rank_readers_match_plain_python(spark, scale, job, restate):
    tables = data_dir(scale)
    responses = pq.read_table(f"{tables}/responses.parquet").to_pylist()
    got = sorted((tuple(norm(v) for v in r) for r in getattr(jobs, job)(spark, tables).collect()), key=repr)
    want = sorted((tuple(norm(v) for v in r) for r in restate(responses)), key=repr)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_taxonomy_refresh_matches_plain_python(spark, scale):
    import datetime as dt
    tables = data_dir(scale)
    responses = pq.read_table(f"{tables}/responses.parquet").to_pylist()
    taxonomy = pq.read_table(f"{tables}/taxonomy.parquet").to_pylist()
    got = sorted((tuple(norm(v) for v in r) for r in jobs.refresh_taxonomy(spark, tables).collect()), key=repr)
    want = sorted((tuple(norm(v) for v in r)
                   for r in brute.refreshed_taxonomy(responses, taxonomy, dt.date(2024, 6, 1))), key=repr)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rekey_matches_plain_python(spark, scale):
    tables = data_dir(scale)
    args = [pq.read_table(f"{tables}/{n}.parquet").to_pylist()
            for n in ("listings", "freshness", "manual_review", "purchases", "skus")]
    got = sorted((tuple(norm(v) for v in r) for r in jobs.rekey_asin(spark, tables).collect()), key=repr)
    want = sorted((tuple(norm(v) for v in r) for r in brute.rekeyed(*args)), key=repr)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_candidates_and_reconciliation_match_plain_python(spark, scale):
    tables = data_dir(scale)
    responses = pq.read_table(f"{tables}/responses.parquet").to_pylist()
    catalog = pq.read_table(f"{tables}/source_catalog.parquet").to_pylist()
    got = sorted((tuple(norm(v) for v in r) for r in jobs.upsert_candidates(spark, tables).collect()), key=repr)
    want = sorted((tuple(norm(v) for v in r) for r in brute.candidates(responses, catalog)), key=repr)
    assert got == want, diff(got, want)
    got = sorted((tuple(r) for r in jobs.reconcile_ids(spark, tables).collect()), key=repr)
    assert got == sorted(brute.reconciled(responses), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_failed_payload_samples_match_plain_python(spark, scale):
    tables = data_dir(scale)
    responses = pq.read_table(f"{tables}/responses.parquet").to_pylist()
    payload, newest = {r["seq"]: r["payload"] for r in responses}, {}
    for seq, _, _, fmt, code, _ in brute.classify(responses):
        if code is not None and payload[seq]:
            newest[code, fmt] = max(seq, newest.get((code, fmt), seq))
    got = sorted(tuple(r) for r in jobs.quarantine_errors(spark, tables).collect())
    assert got == sorted((code, fmt, seq, payload[seq]) for (code, fmt), seq in newest.items())


def test_exported_files_hold_the_returned_rows(spark, tmp_path, monkeypatch):
    from flipline.sources.tables import SnapshotStore
    monkeypatch.setattr(SnapshotStore, "path", lambda self, table: str(tmp_path / table))
    tables = data_dir("sf0.001")
    listings = pq.read_table(f"{tables}/listings.parquet").to_pylist()
    want = sorted((r["asin"], r["az_name"], r["net"], None, r["salesrank"]) for r in listings if r["net"] is not None and r["net"] > 0)
    out = jobs.export_sheet(spark, tables)
    assert out.columns == ["asin", "az_name", "net", "unknown_col", "salesrank"]
    assert sorted(map(tuple, out.collect())) == want
    written = spark.read.option("header", "true").csv(str(tmp_path / "export_listings"))
    assert written.columns == out.columns
    assert sorted(r.asin for r in written.collect()) == [row[0] for row in want]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, restate, inputs", [
    ("resolve_candidates", brute.resolved_candidates, ("responses", "source_catalog")),
    ("record_buying_sheet", brute.bought_lots, ("purchase_drafts", "listings", "skus", "purchases")),
    ("sku_performance", brute.sku_figures, ("skus", "listings", "responses")),
])
def test_choices_and_figures_match_plain_python(spark, scale, job, restate, inputs):
    tables = data_dir(scale)
    args = [pq.read_table(f"{tables}/{name}.parquet").to_pylist() for name in inputs]
    got = sorted((tuple(norm(v) for v in r) for r in getattr(jobs, job)(spark, tables).collect()), key=repr)
    want = sorted((tuple(norm(v) for v in r) for r in restate(*args)), key=repr)
    assert got and got == want, diff(got, want)
