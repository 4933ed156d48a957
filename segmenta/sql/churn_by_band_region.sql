WITH @common@
SELECT faixa_valor, regiao, count(*) AS contratos, count_if(is_churner <> 'ativo') AS churners
FROM view_x GROUP BY faixa_valor, regiao
