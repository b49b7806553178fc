"""The typed ad log: 85 positional columns, as the platform's log producers emit them.

Every job that reads the log reads it with this declared schema, so a file that
lacks a column or types one differently fails loudly instead of being inferred.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

_S, _I, _D = StringType(), IntegerType(), DoubleType()

# Column names and types of the ad log in their fixed positional order
# (48 string, 25 int and 12 double columns).
LOG_COLUMNS: list[tuple[str, object]] = [
    ("sessionid", _S), ("advertisersid", _I), ("adorderid", _I), ("adcreativeid", _I),
    ("adplatformproviderid", _I), ("sdkversion", _S), ("adplatformkey", _S),
    ("putinmodeltype", _I), ("requestmode", _I), ("adprice", _D), ("adppprice", _D),
    ("requestdate", _S), ("ip", _S), ("appid", _S), ("appname", _S), ("uuid", _S),
    ("device", _S), ("client", _I), ("osversion", _S), ("density", _S), ("pw", _I),
    ("ph", _I), ("long", _S), ("lat", _S), ("provincename", _S), ("cityname", _S),
    ("ispid", _I), ("ispname", _S), ("networkmannerid", _I), ("networkmannername", _S),
    ("iseffective", _I), ("isbilling", _I), ("adspacetype", _I), ("adspacetypename", _S),
    ("devicetype", _I), ("processnode", _I), ("apptype", _I), ("district", _S),
    ("paymode", _I), ("isbid", _I), ("bidprice", _D), ("winprice", _D), ("iswin", _I),
    ("cur", _S), ("rate", _D), ("cnywinprice", _D), ("imei", _S), ("mac", _S),
    ("idfa", _S), ("openudid", _S), ("androidid", _S), ("rtbprovince", _S),
    ("rtbcity", _S), ("rtbdistrict", _S), ("rtbstreet", _S), ("storeurl", _S),
    ("realip", _S), ("isqualityapp", _I), ("bidfloor", _D), ("aw", _I), ("ah", _I),
    ("imeimd5", _S), ("macmd5", _S), ("idfamd5", _S), ("openudidmd5", _S),
    ("androididmd5", _S), ("imeisha1", _S), ("macsha1", _S), ("idfasha1", _S),
    ("openudidsha1", _S), ("androididsha1", _S), ("uuidunknow", _S), ("userid", _S),
    ("iptype", _I), ("initbidprice", _D), ("adpayment", _D), ("agentrate", _D),
    ("lomarkrate", _D), ("adxrate", _D), ("title", _S), ("keywords", _S), ("tagid", _S),
    ("callbackdate", _S), ("channelid", _S), ("mediatype", _I),
]

LOG_WIDTH = len(LOG_COLUMNS)

LOG_SCHEMA = StructType([StructField(name, dtype, True) for name, dtype in LOG_COLUMNS])

LOG_COLUMN_NAMES = [name for name, _ in LOG_COLUMNS]

# The nine report metrics, in report column order: seven counts and two money sums.
COUNT_METRICS = ["raw_requests", "valid_requests", "ad_requests", "bids", "wins"]
MONEY_METRICS = ["spend", "cost"]
ENGAGEMENT_METRICS = ["impressions", "clicks"]
METRICS = COUNT_METRICS + MONEY_METRICS + ENGAGEMENT_METRICS

APP_LOOKUP_SCHEMA = StructType([StructField("appid", _S, True), StructField("appname", _S, True)])
DISTRICT_LOOKUP_SCHEMA = StructType(
    [StructField("geohash", _S, True), StructField("business", _S, True)]
)
