-- Household-asset answers decoded to labels.
WITH exam AS (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy)
SELECT NU_INSCRICAO, NU_ANO , CASE Q007 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim, um.' WHEN 'C' THEN 'Sim, dois.' WHEN 'D' THEN 'Sim, três.' WHEN 'E' THEN 'Sim, quatro ou mais.' END AS Q007, CASE Q008 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim, um.' WHEN 'C' THEN 'Sim, dois.' WHEN 'D' THEN 'Sim, três.' WHEN 'E' THEN 'Sim, quatro ou mais.' END AS Q008, CASE Q009 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim, um.' WHEN 'C' THEN 'Sim, dois.' WHEN 'D' THEN 'Sim, três.' WHEN 'E' THEN 'Sim, quatro ou mais.' END AS Q009, CASE Q010 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim, um.' WHEN 'C' THEN 'Sim, dois.' WHEN 'D' THEN 'Sim, três.' WHEN 'E' THEN 'Sim, quatro ou mais.' END AS Q010, CASE Q011 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim, um.' WHEN 'C' THEN 'Sim, dois.' WHEN 'D' THEN 'Sim, três.' WHEN 'E' THEN 'Sim, quatro ou mais.' END AS Q011, CASE Q012 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim, um.' WHEN 'C' THEN 'Sim, dois.' WHEN 'D' THEN 'Sim, três.' WHEN 'E' THEN 'Sim, quatro ou mais.' END AS Q012, CASE Q013 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim, um.' WHEN 'C' THEN 'Sim, dois.' WHEN 'D' THEN 'Sim, três.' WHEN 'E' THEN 'Sim, quatro ou mais.' END AS Q013, CASE Q014 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim, um.' WHEN 'C' THEN 'Sim, dois.' WHEN 'D' THEN 'Sim, três.' WHEN 'E' THEN 'Sim, quatro ou mais.' END AS Q014, CASE Q015 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim, um.' WHEN 'C' THEN 'Sim, dois.' WHEN 'D' THEN 'Sim, três.' WHEN 'E' THEN 'Sim, quatro ou mais.' END AS Q015, CASE Q016 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim, um.' WHEN 'C' THEN 'Sim, dois.' WHEN 'D' THEN 'Sim, três.' WHEN 'E' THEN 'Sim, quatro ou mais.' END AS Q016, CASE Q017 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim, um.' WHEN 'C' THEN 'Sim, dois.' WHEN 'D' THEN 'Sim, três.' WHEN 'E' THEN 'Sim, quatro ou mais.' END AS Q017, CASE Q018 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim, um.' WHEN 'C' THEN 'Sim, dois.' WHEN 'D' THEN 'Sim, três.' WHEN 'E' THEN 'Sim, quatro ou mais.' END AS Q018, CASE Q019 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim, um.' WHEN 'C' THEN 'Sim, dois.' WHEN 'D' THEN 'Sim, três.' WHEN 'E' THEN 'Sim, quatro ou mais.' END AS Q019, CASE Q020 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim, um.' WHEN 'C' THEN 'Sim, dois.' WHEN 'D' THEN 'Sim, três.' WHEN 'E' THEN 'Sim, quatro ou mais.' END AS Q020, CASE Q021 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim.' END AS Q021, CASE Q022 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim, um.' WHEN 'C' THEN 'Sim, dois.' WHEN 'D' THEN 'Sim, três.' WHEN 'E' THEN 'Sim, quatro ou mais.' END AS Q022, CASE Q023 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim.' END AS Q023, CASE Q024 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim, um.' WHEN 'C' THEN 'Sim, dois.' WHEN 'D' THEN 'Sim, três.' WHEN 'E' THEN 'Sim, quatro ou mais.' END AS Q024, CASE Q025 WHEN 'A' THEN 'Não.' WHEN 'B' THEN 'Sim.' END AS Q025 FROM exam
