-- Smoking-related ICD-10 categories with their disease group and attributable fraction.
SELECT first_category, last_category, desc_doenca, nu_fap::DECIMAL(3, 2) AS nu_fap
FROM (VALUES
    ('C00', 'C14', 'Câncer de Boca e Faringe', 0.59),
    ('C15', 'C15', 'Câncer de Esôfago', 0.65),
    ('C25', 'C25', 'Câncer de Pâncreas', 0.20),
    ('C32', 'C32', 'Câncer de Laringe', 0.80),
    ('C33', 'C34', 'Câncer de Pulmão', 0.78),
    ('C53', 'C53', 'Câncer do Colo do Útero', 0.09),
    ('C67', 'C67', 'Câncer de Bexiga', 0.38),
    ('F17', 'F17', 'Doenças ligadas diretamente ao Tabaco', 1.00),
    ('I20', 'I25', 'Doença Isquêmica do Coração (IAM)', 0.25),
    ('I60', 'I69', 'Doença Cerebrovascular (AVC)', 0.15),
    ('I70', 'I70', 'Aterosclerose', 0.11),
    ('J40', 'J44', 'DPOC', 0.68),
    ('T65', 'T65', 'Doenças ligadas diretamente ao Tabaco', 1.00),
    ('Z72', 'Z72', 'Doenças ligadas diretamente ao Tabaco', 1.00)
) AS rules (first_category, last_category, desc_doenca, nu_fap)
