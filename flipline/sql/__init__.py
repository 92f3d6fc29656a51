"""SQL statements of what some jobs return, written independently of the
DataFrame code and run on DuckDB over the same tables by the tests."""

from __future__ import annotations

from importlib import resources


def read(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


#: Job name -> the statement that states its result.
STATEMENT_OF_JOB = {
    "mark_duplicate_upcs": "duplicate_upc_flags",
    "clean_upcs": "padded_upcs",
    "purge_bad_upcs": "digit_upcs_kept",
    "items_due_for_match": "items_to_match",
    "active_skus": "active_sku_keys",
    "retired_skus": "retired_sku_keys",
    "inventory_balances": "sku_balances",
    "seed_skus": "seeded_skus",
    "my_price": "selling_prices",
    "net_profit": "net_profits",
    "fees_due": "fee_work_list",
    "competitive_prices_due": "buy_box_work_list",
    "offers_due": "offer_work_list",
    "sync_source_attributes": "source_attributes",
    "sales_rank_ratio": "rank_ratios",
    "categories_due": "categories_to_crawl",
    "union_new_keys": "listing_and_new_fee_rows",
    "unflagged_skus": "unflagged_sku_asins",
    "reuse_shortest_sku": "shortest_skus",
    "export_expiry_lots": "expiry_lot_text",
    "ingest_fee_estimates": "fee_observations",
    "usage_buckets": "call_buckets",
    "usage_last_day": "calls_last_day",
    "usage_by_operation": "calls_per_minute",
    "shortlist_view": "review_shortlist",
    "propagate_fetch_times": "source_fetch_stamps",
    "inventory_views": "review_inventory_views",
    "apply_sku_edits": "sku_flag_edits",
    "apply_receiving": "receiving_edits",
    "stalest_items": "stalest_catalog_items",
    "select_items": "looked_up_items",
    "stamp_match_attempts": "match_attempt_stamps",
    "ordered_lookup": "expiry_lookup_in_list_order",
    "inventory_refresh_due": "inventory_work_lists",
    "manual_items_due": "hand_added_work_lists",
    "fee_requests": "fee_request_prices",
    "upsert_restricted_brands": "restricted_brands_with_dates",
    "profit_by_department": "department_profit",
    "match_by_title": "title_matches",
}


def statements() -> dict[str, str]:
    """Job name -> SQL text."""
    return {job: read(name) for job, name in STATEMENT_OF_JOB.items()}
