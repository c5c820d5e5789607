"""Temporary warehouses built directly from the inputs, for running a job without a full load."""

from functools import partial

from starhouse.model import Dimension
from starhouse.plans.gold import load_dimension, load_gold
from starhouse.plans.silver import clean_input
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.inputs import Inputs


def build_temp_dimension_warehouse(inputs: Inputs, dimension: Dimension) -> Warehouse:
    """Build a temporary warehouse containing a single dimension."""
    warehouse = Warehouse.temporary(inputs.spark)
    load_dimension(warehouse, clean_input(inputs, dimension.entity), dimension)
    return warehouse


def build_temp_gold_warehouse(inputs: Inputs) -> Warehouse:
    """Build a temporary warehouse containing the three dimensions and the fact table."""
    warehouse = Warehouse.temporary(inputs.spark)
    load_gold(warehouse, partial(clean_input, inputs))
    return warehouse
