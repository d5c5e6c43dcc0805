"""Korean labels used by data providers, and their mappings to output column names."""

ANNUAL = "연간"
QUARTER = "분기"
TRAILING = "연환산"

ACTUAL = "실적"
FORECAST = "전망"
FORECAST_MARK = "(E)"
PROVISIONAL_MARK = "(P)"
PRIOR_YEAR_MARK = "(-1Y)"
# The header of an indicator column that has no date yet.
UNDATED = "월"

CONSOLIDATED = "연결"
SEPARATE = "개별"
# The label for the separate basis on statement and company pages.
STANDALONE = "별도"

DOMESTIC = "내수"
EXPORT = "수출"

MARKETS = ("KOSPI", "KOSDAQ")
# The portal's industry label for unclassified companies.
OTHER_INDUSTRY = "기타"

# Per-feed mappings from item label to column name in the fixed-schema wide tables.
STATEMENT_ITEMS = {
    "매출액": "revenue",
    "영업이익": "operating_profit",
    "당기순이익": "net_income",
    "자산": "assets",
    "부채": "liabilities",
    "자본": "equity",
}
RATIO_ITEMS = {
    "부채비율": "debt_ratio",
    "영업이익률": "operating_margin",
    "ROE": "roe",
    "순이익(연율화)": "annualized_income",
    "매출액": "revenue",
    "영업이익": "operating_profit",
}
INVEST_ITEMS = {
    "EPS(원)": "eps",
    "BPS(원)": "bps",
    "PER": "per",
    "PBR": "pbr",
    "EV/EBITDA": "ev_ebitda",
    "배당금(현금)(억원)": "dividends",
    "배당성향(현금,%)": "payout_ratio",
}
HIGHLIGHT_ITEMS = {
    "매출액": "revenue",
    "영업이익": "operating_profit",
    "부채비율": "debt_ratio",
    "ROE": "roe",
    "EPS": "eps",
    "PER": "per",
}
COST_ITEMS = {
    "매출원가율": "cogs_ratio",
    "판관비율": "sga_ratio",
}
EARNINGS_ITEMS = {
    "매출액": "revenue",
    "영업이익": "operating_profit",
    "당기순이익": "net_income",
    "영업이익률": "operating_margin",
    "순이익률": "net_margin",
    "ROE(지배주주)": "roe",
    "부채비율": "debt_ratio",
    "당좌비율": "quick_ratio",
    "유보율": "reserve_ratio",
    "EPS(원)": "eps",
    "PER(배)": "per",
    "BPS(원)": "bps",
    "PBR(배)": "pbr",
    "주당배당금(원)": "dps",
    "시가배당률(%)": "dividend_yield",
    "배당성향(%)": "payout_ratio",
}
# Indicator items are matched on the first word of their label.
INDICATOR_ITEMS = {
    "PBR": "pbr",
    "PER": "per",
    "ROE": "roe",
    "순이익률": "net_margin",
    "영업이익률": "operating_margin",
    "주당순이익(EPS,개별)": "eps_separate",
    "주당순이익(EPS,연결지배)": "eps_controlling",
    "주당순자산(지분법)": "bps",
    "주당": "dps",
    "시가": "dividend_yield",
}
FIVE_YEAR_ITEMS = {
    "5년PER": "per_5y",
    "5년PBR": "pbr_5y",
    "5년ROE": "roe_5y",
    "5년EPS성장률": "eps_growth_5y",
    "5년BPS성장률": "bps_growth_5y",
}
SUMMARY_ITEMS = {
    "PER": "per_r",
    "PBR": "pbr_r",
    "ROE": "roe_r",
    "ROS": "ros_r",
    "S/A": "sa_r",
    "A/E": "ae_r",
}

# Maps company description topics to column names.
TOPICS = {
    "사업환경": "environment",
    "경기변동": "cyclicality",
    "주요제품": "product_detail",
    "원재료": "raw_materials",
    "실적변수": "earnings_drivers",
    "재무리스크": "financial_risk",
    "신규사업": "new_business",
}
