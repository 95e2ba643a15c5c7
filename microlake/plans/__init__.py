"""Education jobs and reports: exam editions, the item bank and the school census, loaded
into a layered lake and queried. Each public job takes ``(spark, data_dir)`` and returns a
DataFrame; the building blocks take DataFrames."""
