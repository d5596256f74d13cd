SELECT * FROM ${spellings} QUALIFY count(*) OVER (PARTITION BY folded_name) > 1
