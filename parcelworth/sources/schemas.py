"""Extract schemas: the normalized names and types of the columns that the jobs read."""


def _build_column_types(**names_by_type: str) -> dict[str, str]:
    return {
        name: type_ for type_, names in names_by_type.items() for name in names.split()
    }


_DC_HOME_COLUMNS = _build_column_types(
    bigint="objectid bathrm hf_bathrm rooms bedrm ayb yr_rmdl eyb fireplaces landarea heat",
    string="ssl qualified saledate ac",
    double="price",
)

EXTRACT_COLUMNS = {
    "dc_houses": _DC_HOME_COLUMNS
    | _build_column_types(
        bigint="usecode gba grade cndtn kitchens num_units roof extwall intwall",
        double="stories",
    ),
    "dc_condos": _DC_HOME_COLUMNS
    | _build_column_types(string="usecode", bigint="living_gba"),
    "dc_address_points": _build_column_types(
        string="ssl address residential_type",
        double="latitude longitude",
    ),
    "dc_residential_units": _build_column_types(
        string="condo_ssl primary_address full_address"
    ),
    "fairfax_sales": _build_column_types(
        bigint="objectid",
        string="parid saledt saleval_desc",
        double="price",
        timestamp="recorded_at",
    ),
    "fairfax_address_points": _build_column_types(
        bigint="objectid",
        string="parcel_identification_number",
        double="x y",
    ),
    "fairfax_dwellings": _build_column_types(
        bigint="objectid yrblt effyr yrremod rmbed fixbath fixhalf recromarea wbfp_pf bsmtcar sfla",
        string="parid grade_desc bsmt_desc cdu_desc extwall_desc heat_desc user13_desc",
    ),
    "wake_parcels": _build_column_types(
        bigint="objectid year_built",
        string="pin_num sale_date deisgn_styl",
        double="totsalprice bldg_val land_val total_value",
    ),
    "wake_address_points": _build_column_types(
        bigint="objectid",
        string="pin_num",
        double="latitude longitude",
    ),
    "nyc_tax_lots": _build_column_types(
        double="bbl",
        bigint="borocode block lot yearbuilt yearalter1 yearalter2 landuse",
        string="address ltdheight bldgclass",
    ),
    "nys_address_points": _build_column_types(
        bigint="objectid addressnumber",
        string="countyname streetname posttype",
        double="latitude longitude",
    ),
    "sale_files": _build_column_types(string="file_path", binary="file_bytes"),
}
