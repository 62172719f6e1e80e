-- Every leaf that a walk can reach, with the ranges of vol and vol2 that lead to it.
WITH RECURSIVE walked AS (
    SELECT *, '-inf'::DOUBLE AS low, 'inf'::DOUBLE AS high, '-inf'::DOUBLE AS low2, 'inf'::DOUBLE AS high2
    FROM model_nodes WHERE node_no = 1
    UNION ALL
    SELECT child.*,
           if(parent.feature = 'vol' AND child.node_no > 2 * parent.node_no, greatest(low, parent.threshold), low),
           if(parent.feature = 'vol' AND child.node_no = 2 * parent.node_no, least(high, parent.threshold), high),
           if(parent.feature = 'vol2' AND child.node_no > 2 * parent.node_no, greatest(low2, parent.threshold), low2),
           if(parent.feature = 'vol2' AND child.node_no = 2 * parent.node_no, least(high2, parent.threshold), high2)
    FROM walked parent JOIN model_nodes child USING (run_id, fold, tree_no)
    WHERE child.node_no // 2 = parent.node_no AND parent.feature IN ('vol', 'vol2') AND isfinite(parent.threshold)
)
SELECT run_id, fold, tree_no, low, high, low2, high2, leaf_value
FROM walked WHERE coalesce(feature, '') NOT IN ('vol', 'vol2') AND isfinite(leaf_value)
