"""Definitions of the six CRM and ERP feeds. Any column may contain nulls or duplicates."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Feed:
    """A source table definition: its name in each layer, file name prefix and schema."""

    table: str
    file_stem: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def bronze(self) -> str:
        return f"bronze.{self.table}"

    @property
    def silver(self) -> str:
        return f"silver.{self.table}"

    @property
    def quarantine(self) -> str:
        return f"quarantine.{self.table}"


# Table names, file name prefixes and columns, in the order the source systems export them.
CUSTOMERS = Feed(
    "crm_cust_info",
    "cust_info",
    {
        "cst_id": "bigint",
        "cst_key": "string",
        "cst_firstname": "string",
        "cst_lastname": "string",
        "cst_marital_status": "string",
        "cst_gndr": "string",
        "cst_create_date": "date",
    },
)
PRODUCTS = Feed(
    "crm_prd_info",
    "prd_info",
    {
        "prd_id": "bigint",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "timestamp_ntz",
        "prd_end_dt": "timestamp_ntz",
    },
)
SALES = Feed(
    "crm_sales_details",
    "sales_details",
    {
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "bigint",
        "sls_order_dt": "int",
        "sls_ship_dt": "int",
        "sls_due_dt": "int",
        "sls_sales": "int",
        "sls_quantity": "int",
        "sls_price": "int",
    },
)
DEMOGRAPHICS = Feed(
    "erp_cust_az12", "cust_az12", {"cid": "string", "bdate": "date", "gen": "string"}
)
LOCATIONS = Feed("erp_loc_a101", "loc_a101", {"cid": "string", "cntry": "string"})
CATEGORIES = Feed(
    "erp_px_cat_g1v2",
    "px_cat_g1v2",
    {"id": "string", "cat": "string", "subcat": "string", "maintenance": "string"},
)

FEEDS = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)
