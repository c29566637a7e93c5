-- include: line_stages
SELECT Month, Vendor, Language, Modality, Minutes, Cost, Calls, CPM, Avg_Call_Length FROM base
