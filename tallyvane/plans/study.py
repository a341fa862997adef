"""Publish the study, either from the stored tables or after loading all landed data."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tallyvane.plans.companies import upsert_profiles
from tallyvane.plans.load import Load
from tallyvane.plans.prices import load_prices
from tallyvane.plans.statements import refresh_statements
from tallyvane.research.study import Screens, StudyInputs, build_screened_study
from tallyvane.sources.loaded import LoadedDataset


def publish_study(
    load: Load, inputs: StudyInputs, screens: Screens = Screens()
) -> DataFrame:
    """Overwrite the study table with the results for the whole market and return it."""
    load.warehouse.study.overwrite(
        build_screened_study(inputs, screens=screens), load.step()
    )
    return load.warehouse.study.read()


def refresh_and_study(load: Load) -> DataFrame:
    """Upsert the landed profiles, statements and prices, then publish the study based on them."""
    profiles = upsert_profiles(load)
    refresh_statements(load)
    load_prices(load, profiles, dates=None)
    dataset = LoadedDataset(load.warehouse, load.data.folder.path)
    return publish_study(load, replace(StudyInputs.stored(dataset), companies=profiles))
