"""Whole jobs that read inputs, run several reports and write their outputs."""

from tabular_insights.plans.basket_report import basket_report
from tabular_insights.plans.flower_classifier import flower_classifier, prototype_classifier
from tabular_insights.plans.listing_report import listing_report

__all__ = ["basket_report", "flower_classifier", "listing_report", "prototype_classifier"]
