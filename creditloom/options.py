"""Options of a conversion run, with the defaults a standard run uses."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ConvertOptions:
    as_of: dt.date = dt.date(2025, 6, 30)
    # Credit class given to PD issuers whose implied-class flag is False.
    implied_credit_class: bool = True
    credit_class: str = "CS15"
    interpolate_lgd: bool = False
    prefer_model_rsq: bool = False
    prefer_model_country: bool = True
    prefer_model_industry: bool = False
    fill_rsq_with_constant: bool = True
    default_rsq: float = 0.159719318
    fill_loadings_from_peers: bool = True
    peer_column: str = "securityType"
    format_version: str | None = "10.6"
    # Stop before writing anything when a weight or payment rule is broken.
    strict: bool = False
