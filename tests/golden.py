"""A 13-row export file with ties, singletons, overlapping classes and an empty headline.

All records are made up for the tests.
"""

GOLDEN_CSV = """IncidntNum,Category,Descript,DayOfWeek,Date,Time,PdDistrict,Resolution,Address,X,Y,Location,PdId
1,LARCENY/THEFT,"THEFT, PETTY",Thursday,11/03/2016,18:05,SOUTHERN,NONE,A ST / B ST,-122.40,37.77,"(37.77, -122.40)",101
1,ASSAULT,BATTERY,Thursday,11/03/2016,18:05,SOUTHERN,NONE,A ST / B ST,-122.40,37.77,"(37.77, -122.40)",102
1,ASSAULT,THREATS,Thursday,11/03/2016,18:05,SOUTHERN,"ARREST, BOOKED",A ST / B ST,-122.40,37.77,"(37.77, -122.40)",103
2,LARCENY/THEFT,SHOPLIFTING,Tuesday,11/01/2016,09:30,SOUTHERN,"ARREST, CITED",C ST,-122.41,37.78,"(37.78, -122.41)",201
2,FRAUD,CARD,Tuesday,11/01/2016,09:30,SOUTHERN,"ARREST, CITED",C ST,-122.41,37.78,"(37.78, -122.41)",202
3,VEHICLE THEFT,CAR,Thursday,03/10/2016,09:00,NORTHERN,NONE,D ST,-122.42,37.79,"(37.79, -122.42)",301
3,KIDNAPPING,ADULT,Thursday,03/10/2016,09:00,NORTHERN,"ARREST, BOOKED",D ST,-122.42,37.79,"(37.79, -122.42)",302
3,KIDNAPPING,ATTEMPT,Thursday,03/10/2016,09:00,NORTHERN,"ARREST, BOOKED",D ST,-122.42,37.79,"(37.79, -122.42)",303
4,LARCENY/THEFT,BICYCLE,Tuesday,12/31/2013,23:59,CENTRAL,NONE,E ST,-122.43,37.80,"(37.80, -122.43)",401
4,OTHER OFFENSES,TRAFFIC,Tuesday,12/31/2013,23:59,CENTRAL,NONE,E ST,-122.43,37.80,"(37.80, -122.43)",402
4,OTHER OFFENSES,PERMIT,Tuesday,12/31/2013,23:59,CENTRAL,UNFOUNDED,E ST,-122.43,37.80,"(37.80, -122.43)",403
5,LARCENY/THEFT,WALLET,Friday,01/01/2016,00:01,MISSION,NONE,F ST,-122.44,37.76,"(37.76, -122.44)",501
6,"NOISE, NIGHT",null,Wednesday,01/01/2014,00:01,,NONE,G ST,,,,601
"""

# Blue- and white-collar categories in cleaned spelling; KIDNAPPING and
# RECOVERED VEHICLE are in both classes.
COLLAR_CLASSES = {
    "blue": ["ASSAULT", "BURGLARY", "DISORDERLY CONDUCT", "KIDNAPPING", "LARCENY-THEFT",
             "RECOVERED VEHICLE", "ROBBERY", "STOLEN PROPERTY", "VANDALISM", "VEHICLE THEFT"],
    "white": ["BAD CHECKS", "BRIBERY", "EMBEZZLEMENT", "EXTORTION", "FORGERY-COUNTERFEITING",
              "FRAUD", "GAMBLING", "KIDNAPPING", "RECOVERED VEHICLE", "SECONDARY CODES"],
}


def golden_lines(spark, text=GOLDEN_CSV, file_name="golden.csv"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(text.strip("\n").split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def golden_classes(spark):
    rows = [(cls, cat) for cls, cats in COLLAR_CLASSES.items() for cat in cats]
    return spark.createDataFrame(rows, "class_name string, category string")
