"""Small inputs built by the tests (all values are made up for the tests)."""

from tallyflow.schemas import CONTACT_FIELDS

GOLDEN_CSV = """age,job,marital,education,default,balance,housing,loan,contact,day,month,duration,campaign,pdays,previous,poutcome,deposit
34,admin,married,secondary,no,1200,yes,no,cellular,5,may,310,1,-1,0,unknown,yes
51,admin,single,tertiary,no,-40,no,no,cellular,6,may,95,2,-1,0,unknown,yes
28,student,single,secondary,no,300,no,no,cellular,7,may,420,1,90,2,success,yes
45,technician,married,primary,yes,0,yes,yes,cellular,8,may,60,4,-1,0,unknown,no
63,retired,divorced,primary,no,5400,yes,no,telephone,9,jun,130,1,-1,0,unknown,no
39,technician,married,tertiary,no,870,no,no,cellular,10,jun,505,2,180,1,failure,yes
42,admin,married,secondary,no,15,yes,yes,cellular,11,jun,45,3,-1,0,unknown,no
70,retired,married,primary,no,9100,no,no,telephone,12,jul,610,1,-1,0,unknown,yes
31,,single,unknown,no,220,,no,unknown,13,jul,280,1,-1,0,unknown,yes
36,technician,single,secondary,no,640,yes,no,unknown,14,jul,75,2,-1,0,unknown,
47,technician,divorced,tertiary,no,2300,no,no,cellular,15,aug,390,1,30,3,success,yes
55,services,married,secondary,no,-310,unknown,yes,,16,aug,20,6,-1,0,unknown,YES
"""


def golden_rows():
    lines = GOLDEN_CSV.strip().split("\n")[1:]
    rows = []
    for line in lines:
        vals = line.split(",")
        row = []
        for name, v in zip(CONTACT_FIELDS, vals):
            if v == "":
                row.append(None)
            elif name in ("age", "balance", "day", "duration", "campaign", "pdays", "previous"):
                row.append(int(v))
            else:
                row.append(v)
        rows.append(tuple(row))
    return rows


def golden_df(spark):
    from tallyflow.schemas import CONTACT_SCHEMA
    return spark.createDataFrame(golden_rows(), CONTACT_SCHEMA)
