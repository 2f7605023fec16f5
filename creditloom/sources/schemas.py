"""Declared schemas of the raw credit book.

Tables are read with these schemas instead of inferring types, so ids stay
text, dates stay text until parsed on purpose and a file that does not match
fails loudly. ``line_no`` is the row's position in its source file: it orders
the file and decides every file-order index.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

S, D, L, I = StringType(), DoubleType(), LongType(), IntegerType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Number of country (cwgt) and industry (iwgt) columns in the firm factor model.
N_COUNTRY_FACTORS = 30
N_INDUSTRY_FACTORS = 61

BOOK_SCHEMAS: dict[str, StructType] = {
    "issuers": _schema(
        ("counterpartyName", S), ("asset_class", S), ("pid", S), ("CountryCode", S),
        ("country", S), ("CreditClass", S), ("ZScoreModel", S), ("MPR", S),
        ("TransitionMatrix", S), ("RSQ", D), ("securityType", S), ("Economy", S),
        ("line_no", L)),
    "factor_loadings": _schema(
        ("counterpartyName", S), ("asset_class", S), ("factors", S), ("weights", D),
        ("line_no", L)),
    "pd_points": _schema(
        ("counterpartyName", S), ("asset_class", S), ("Years", D), ("pd", D),
        ("ImpliedCreditClass", S), ("line_no", L)),
    "instruments": _schema(
        ("counterpartyName", S), ("instrumentName", S), ("asset_class", S),
        ("instrumentType", S), ("interestType", S), ("Economy", S), ("MaturityDate", S),
        ("Coupon", D), ("CouponFrequency", S), ("Margin", D), ("RBCFactors", S),
        ("SurvivalFactor", D), ("line_no", L)),
    "lgd_points": _schema(
        ("counterpartyName", S), ("instrumentName", S), ("lgdDate", S), ("lgd", D),
        ("lgdVariance", D), ("line_no", L)),
    "cashflows": _schema(
        ("counterpartyName", S), ("instrumentName", S), ("cashflowDate", DateType()),
        ("cashflowAmount", D), ("line_no", L)),
    "coupon_payments": _schema(
        ("counterpartyName", S), ("instrumentName", S), ("Date", DateType()),
        ("PaymentAmount", D), ("line_no", L)),
    "laggard_shares": _schema(
        ("counterpartyName", S), ("lag_months", I), ("share", D), ("line_no", L)),
    "firm_factors": _schema(
        ("pid", S), ("RSQ", D),
        *[(f"cwgt{k}", D) for k in range(1, N_COUNTRY_FACTORS + 1)],
        *[(f"iwgt{k}", D) for k in range(1, N_INDUSTRY_FACTORS + 1)],
        ("line_no", L)),
    "factor_codes": _schema(
        ("factorcode", S), ("family", S), ("Region", S), ("TwoLetterCode", S),
        ("description", S)),
    "portfolios": _schema(
        ("portfolioName", S), ("Economy", S), ("WeightDefinition", S), ("line_no", L)),
    "holdings": _schema(
        ("portfolioName", S), ("folder", S), ("counterpartyName", S), ("instrumentName", S),
        ("Weights", D), ("CurrencyHedge", S), ("line_no", L)),
}

BOOK_TABLES = tuple(BOOK_SCHEMAS)

# The second input layout: loans behind structured deals, keyed by ids.
DEAL_SCHEMAS: dict[str, StructType] = {
    "deal_counterparties": _schema(
        ("counterpartyId", L), ("counterpartyName", S), ("dataType", S), ("instrumentId", S),
        ("counterpartyCountryCode", S), ("rsquared", D), ("PDTS", BooleanType()), ("line_no", L)),
    "deal_factors": _schema(
        ("counterpartyId", L), ("factorName", S), ("factorCoefficient", D), ("line_no", L)),
    "deal_loans": _schema(
        ("instrumentId", S), ("loanType", S), ("instrumentCurrency", S), ("interestTypeName", S),
        ("fixedRate", D), ("fixedRateInterestFreq", S), ("referenceYieldCurve", S),
        ("drawnSpread", D), ("drawnSpreadFreq", S), ("RBCFactors", S), ("maturityDate", DateType()),
        ("lgd", D), ("lgdVarianceParam", D), ("lgdScheduleName", S), ("line_no", L)),
    "deal_points": _schema(
        ("pointKey", S), ("pointType", S), ("term", D), ("pointValue", D), ("pointDate", DateType()),
        ("lgdVarianceParam", D), ("dataType", S), ("line_no", L)),
}
