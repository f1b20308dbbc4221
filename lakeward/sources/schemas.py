"""DDL schemas for the lake's source tables.

Explicit schemas avoid schema inference on every read and pin the types that the jobs rely on.
"""

SALE_COLUMNS = (
    "transaction_id bigint, customer_id string, transaction_date timestamp_ntz, "
    "product_id string, amount decimal(18,2), payment_method string"
)

TRANSACTIONS = f"{SALE_COLUMNS}, received_at timestamp_ntz"

CUSTOMERS = (
    "customer_id string, first_name string, last_name string, email string, "
    "signup_date timestamp_ntz, country string"
)

PRODUCTS = "product_id string, product_name string, category string, price decimal(18,2), in_stock boolean"

CRM_UPDATES = (
    f"update_id bigint, {CUSTOMERS}, is_deleted boolean, changed_at timestamp_ntz, "
    "received_at timestamp_ntz"
)

LANDING_FILES = "file_id bigint, bucket_name string, object_name string, uploaded_at timestamp_ntz, body string"

GOVERN_DOCUMENTS = (
    "document_id bigint, doc_path string, stored_at timestamp_ntz, body string"
)

CATALOG_ENTRIES = (
    "entry_id bigint, source_bucket string, object_name string, uploaded_at timestamp_ntz, "
    "file_format string, row_count bigint, "
    "column_types array<struct<column_name string, data_type string>>, "
    "tags struct<description string, data_owner string, data_classification string, "
    "update_frequency string, refresh_frequency string>"
)

LINEAGE_EDGES = (
    "edge_id bigint, logged_at timestamp_ntz, "
    "source_ref struct<bucket_name string, object_name string>, "
    "target_ref struct<bucket_name string, object_name string>, transformation string"
)

QUALITY_RUNS = (
    "run_id bigint, dataset string, checked_at timestamp_ntz, row_count bigint, "
    "checks array<struct<check_type string, column_name string, passed boolean, details string>>"
)

ACCESS_REQUESTS = (
    "request_id bigint, requested_at timestamp_ntz, user_name string, member_name string, "
    "bucket_name string, object_name string, action_name string, byte_count bigint"
)

ZONE_POLICIES = (
    "bucket_name string, read_roles array<string>, write_roles array<string>, "
    "delete_roles array<string>, retention_policy string"
)

POLICY_ROLES = "role_name string, members array<string>"
