"""Fixed schemas of the inputs and of the result tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_NTZ, _DATE = T.TimestampNTZType(), T.DateType()
_DEC = T.DecimalType(9, 1)

# Money and distance columns of a taxi trip file, in file order.
TRIP_MEASURES = ["fare", "surcharge", "mtaTax", "tip", "tolls", "improveSurch",
                 "distance", "ehailFee", "total_amount"]


def taxi_trip_schema(vehicle: str = "med") -> T.StructType:
    """Schema of a daily taxi trip file; ``vehicle`` names the fleet's vehicle column."""
    return T.StructType(
        [T.StructField("file_date", _DATE), T.StructField("hack", _S), T.StructField(vehicle, _S),
         T.StructField("pudt", _NTZ), T.StructField("dodt", _NTZ),
         T.StructField("trip_time_secs", _L)]
        + [T.StructField(c, _D) for c in TRIP_MEASURES])


def relief_trip_schema() -> T.StructType:
    """Schema of the relief drivers' trip files, both fleets in one layout."""
    file_date, *rest = taxi_trip_schema("vehicle").fields
    return T.StructType([file_date, T.StructField("fleet", _S), *rest])


FHV_TRIP_SCHEMA = T.StructType([
    T.StructField("datetimeid", _I), T.StructField("Dispatching_base_num", _S),
    T.StructField("tlc_drivers_license_number", _S), T.StructField("license_plate", _S),
    T.StructField("pickup_datetime", _NTZ), T.StructField("dropoff_datetime", _NTZ)])

HV_TRIP_SCHEMA = T.StructType([
    T.StructField("datetimeid", _I), T.StructField("tlc_driver_license_num", _S),
    T.StructField("license_plate", _S), T.StructField("pickup_datetime", _NTZ),
    T.StructField("trip_time", _L), T.StructField("route_id", _S)])

BASE_SCHEMA = T.StructType([
    T.StructField("LIC_NO", _S), T.StructField("lic_class", _S), T.StructField("base_name", _S)])


def shift_table_schema(vehicle: str = "med") -> T.StructType:
    """The monthly shift table; key (``metric_month``, ``shift_id``)."""
    return T.StructType([
        T.StructField("hack", _S), T.StructField(vehicle, _S), T.StructField("shift_id", _L),
        T.StructField("shift_start_time", _NTZ), T.StructField("shift_end_time", _NTZ),
        T.StructField("trips_per_shift", _L), T.StructField("total_hours_per_shift", _D),
        T.StructField("trip_hours_per_shift", _D), T.StructField("cruise_hours_per_shift", _D),
        T.StructField("distance_per_shift", _D), T.StructField("fare_per_shift", _D),
        T.StructField("tip_per_shift", _D), T.StructField("surcharge_per_shift", _D),
        T.StructField("total_amount_per_shift", _D), T.StructField("shift_type", _S),
        T.StructField("metric_weekday", _S), T.StructField("metric_month", _DATE)])


SHIFT_KEY = ["metric_month", "shift_id"]

INDICATOR_SCHEMA = T.StructType([
    T.StructField("Month_Year", _S), T.StructField("License_Class", _S),
    T.StructField("Trips_Per_Day", _L), T.StructField("Farebox_Per_Day", _L),
    T.StructField("Unique_Drivers", _L), T.StructField("Unique_Vehicles", _L),
    T.StructField("Vehicles_Per_Day", _L),
    T.StructField("Avg_Days_Vehicles_on_Road", _DEC), T.StructField("Avg_Hours_Per_Day_Per_Vehicle", _DEC),
    T.StructField("Avg_Days_Drivers_on_Road", _DEC), T.StructField("Avg_Hours_Per_Day_Per_Driver", _DEC),
    T.StructField("Avg_Minutes_Per_Trip", _DEC), T.StructField("Percent_of_Trips_Paid_with_Credit_Card", _DEC),
    T.StructField("Trips_Per_Day_Shared", _L)])

INDICATOR_KEY = ["Month_Year", "License_Class"]
INDICATOR_COLUMNS = [f.name for f in INDICATOR_SCHEMA.fields]
