"""Expected output schemas for jobs without reference SQL: key columns, then non-key columns."""

EXPECTED_SCHEMAS = {
    "approx_amount_quantiles": (
        "payment_method string",
        "purchase_count bigint, p50 decimal(15,2), p90 decimal(15,2), p99 decimal(15,2)",
    ),
    "approx_seller_reach": (
        "seller_id bigint, month_start date",
        "month_buyers bigint, buyers_to_date bigint",
    ),
    "approx_table_statistics": (
        "table_name string, column_name string",
        "row_count bigint, null_count bigint, distinct_estimate bigint",
    ),
    "buyer_segments": (
        "buyer_id bigint",
        "segment int, days_idle int, total_spent decimal(25,2), purchase_count bigint,"
        " offer_count bigint, loan_count bigint, barter_count bigint",
    ),
    "defaulted_payload_fields": (
        "request_id bigint, kind string, field string",
        "value string",
    ),
    "gen_accounts": (
        "user_id bigint",
        "full_name string, password_hash string, user_role string, university_id bigint,"
        " email string, registered_at timestamp_ntz, permission_level string,"
        " assigned_at timestamp_ntz, support_area string, rating decimal(3,1),"
        " completed_sales int, search_preferences string",
    ),
    "gen_bridges": (
        "product_id bigint",
        "first_category_id bigint, second_category_id bigint, subject_id bigint",
    ),
    "gen_catalog": (
        "listing_id bigint",
        "title string, description string, item_type string, detail_id bigint, seller_id bigint,"
        " moderator_id bigint, listed_at timestamp_ntz, status string, rating decimal(3,1),"
        " price decimal(15,2), item_condition string, stock int, hourly_rate decimal(10,2),"
        " modality string, availability string",
    ),
    "gen_delay_sanctions": (
        "loan_id bigint",
        "user_id bigint, status string, admin_id bigint, fine decimal(10,2),"
        " started_at timestamp_ntz, ended_at timestamp_ntz",
    ),
    "gen_dimensions": (
        "kind string, row_id bigint",
        "row_name string, email_domain string, country string, university_id bigint, credits int",
    ),
    "gen_sampled_roles": (
        "user_id bigint",
        "is_seller boolean, is_buyer boolean, rating decimal(3,1), completed_sales int",
    ),
    "gen_sanctions_and_admin_events": (
        "kind string, row_id bigint",
        "note string, actor string, admin_id bigint, user_id bigint, loan_id bigint,"
        " fine decimal(10,2), happened_at timestamp_ntz, ended_at timestamp_ntz, code string",
    ),
    "gen_transactions": (
        "kind string, row_id bigint",
        "buyer_id bigint, listing_id bigint, offered_listing_id bigint, amount decimal(15,2),"
        " happened_at timestamp_ntz, started_at timestamp_ntz, due_at timestamp_ntz,"
        " returned_at timestamp_ntz, status string, payment_method string",
    ),
    "listing_recommendations": (
        "buyer_id bigint, place int",
        "listing_id bigint, score double",
    ),
    "loan_delay_model": ("loan_id bigint", "was_late boolean, late_probability double"),
    "offer_acceptance_model": (
        "offer_id bigint",
        "accepted boolean, accept_probability double",
    ),
    "product_sale_model": (
        "product_id bigint",
        "sold boolean, sale_probability double",
    ),
    "replay_write_requests": (
        "request_id bigint",
        "kind string, reason string, new_id bigint",
    ),
    "run_report_suite": ("report_name string", "row_count bigint"),
    "seed_volume_dataset": (
        "table_name string",
        "row_count bigint, link_count bigint, violation_count bigint",
    ),
    "unfit_payload_fields": (
        "request_id bigint, kind string, actor string, field string",
    ),
    "user_trust_rank": ("user_id bigint", "trust double"),
}
