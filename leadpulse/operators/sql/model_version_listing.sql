SELECT version, algorithm, is_active, trained_at, train_rows, valid_rows, test_rows, base_rate_train,
  base_rate_valid, base_rate_test, metrics.pr_auc AS pr_auc, metrics.roc_auc AS roc_auc, selection_metrics.pr_auc AS selection_pr_auc
FROM model_registry ORDER BY trained_at DESC
