"""Intermediate DataFrames shared by multiple queries."""

from pyspark.sql import DataFrame

from cotrend.operators import weekly
from cotrend.operators.pages import parse_pages
from cotrend.operators.reviews import flag_reviews
from cotrend.sources.inputs import Inputs


def parsed_pages(inputs: Inputs) -> DataFrame:
    return parse_pages(inputs.read_for_parsing("review_pages"))


def flagged_reviews(inputs: Inputs) -> DataFrame:
    return flag_reviews(inputs.read("reviews"))


def case_weeks(inputs: Inputs) -> DataFrame:
    return weekly.case_weeks(inputs.read("daily_cases"))


def product_weeks(inputs: Inputs) -> DataFrame:
    return weekly.build_product_weeks(
        flagged_reviews(inputs), case_weeks(inputs), inputs.read("products")
    )


def area_weeks(inputs: Inputs) -> DataFrame:
    return weekly.area_weeks(
        flagged_reviews(inputs), case_weeks(inputs), inputs.read("products")
    )
