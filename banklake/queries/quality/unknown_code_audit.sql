WITH statuses AS (
    SELECT 'customer_profile' AS source, status AS code, 0 AS money,
        'ATIVO INATIVO BLOQUEADO ENCERRADO EM_ANALISE' AS known FROM customer_profile
    UNION ALL SELECT 'silver_accounts', status, balance,
        'ATIVA INATIVA BLOQUEADA ENCERRADA EM_ANALISE' FROM silver_accounts
    UNION ALL SELECT 'silver_cards', status, credit_limit, 'ATIVO BLOQUEADO CANCELADO EM_ANALISE' FROM silver_cards
    UNION ALL SELECT 'silver_transactions', status, amount,
        'EFETIVADA CANCELADA NEGADA PENDENTE ESTORNADA' FROM silver_transactions
    UNION ALL SELECT 'silver_card_purchases', status, amount,
        'APROVADA CANCELADA NEGADA PENDENTE ESTORNADA' FROM silver_card_purchases
    UNION ALL SELECT 'silver_card_statements', status, billed,
        'ABERTA FECHADA PAGA PAGA_EM_ATRASO EM_ATRASO PARCIAL' FROM silver_card_statements
    UNION ALL SELECT 'silver_proposals', status, amount,
        'APROVADA REPROVADA EM_ANALISE CANCELADA EXPIRADA' FROM silver_proposals
    UNION ALL SELECT 'silver_contracts', status, amount,
        'ATIVO QUITADO RENEGOCIADO INADIMPLENTE CANCELADO' FROM silver_contracts
    UNION ALL SELECT 'silver_instalments', status, amount,
        'ABERTA PAGA PAGA_EM_ATRASO EM_ATRASO RENEGOCIADA' FROM silver_instalments
), loans AS (
    SELECT 'silver_proposals' AS source, product, channel, amount FROM silver_proposals
    UNION ALL SELECT 'silver_contracts', product, channel, amount FROM silver_contracts
), channels AS (
    SELECT source, channel, amount FROM loans
    UNION ALL SELECT 'silver_accounts', channel, balance FROM silver_accounts
    UNION ALL SELECT 'silver_transactions', channel, amount FROM silver_transactions
), cells AS (
    SELECT 'status' AS column_name, * FROM statuses
    UNION ALL SELECT 'channel', *, 'APP SITE AGENCIA CORRESPONDENTE WHATSAPP CALL_CENTER OPEN_FINANCE' FROM channels
    UNION ALL SELECT 'product', source, product, amount,
        'EMPRESTIMO_PESSOAL CONSIGNADO_PRIVADO CONSIGNADO_PUBLICO CONSIGNADO_INSS REFINANCIAMENTO ANTECIPACAO_FGTS'
    FROM loans
), synonyms (synonym, meaning) AS (
    VALUES ('SETTLED', 'EFETIVADA'), ('APPROVED', 'APROVADA'), ('PAID', 'PAGA'), ('ACTIVE', 'ATIVO'),
        ('ACTIVE', 'ATIVA'), ('MOBILE', 'APP'), ('APLICATIVO', 'APP'), ('PORTAL', 'SITE'),
        ('EMPRÉSTIMO PESSOAL', 'EMPRESTIMO_PESSOAL')
)
SELECT source, column_name, code, meaning, count(*) AS row_count, coalesce(sum(money), 0) AS money
FROM cells LEFT JOIN synonyms ON synonym = code AND list_contains(split(known, ' '), meaning)
WHERE list_contains(split(known, ' '), code) IS NOT TRUE
GROUP BY ALL
